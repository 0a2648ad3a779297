"""The best documents for each text of a set of queries, by words in common.

Scores weigh rare words more, count repeats less and less, and count words of long
documents less.  Apart from the logarithm in a word's weight they are whole numbers, so
every machine computes the same ranks.

1. One pass over the texts counts words and keeps those that some query has.
2. Documents whose length gives the same normaliser form a stratum.  A task indexes its
   documents in blocks; within a stratum, postings lie by word and then by occurrences, and
   their part of the score is computed once for each number of occurrences.
3. For a query, the best possible part of each word bounds the score in each stratum.
   Strata are opened by descending bound until none can still reach the block's best ten.
4. The best of all blocks are ranked together.

Queries are read in blocks of a fixed size of text; each costs one pass over the texts.

Words are runs of ASCII letters and digits and of any characters beyond ASCII, with A-Z read
as a-z.  Null texts have no words; documents and queries without words are in no result,
nor are documents without an id.
Rows are taken as they are: documents that share an id are ranked one by one, equal rows of
the query table count once, and queries that share an id each get ranks of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ridepulse.llm.bpe import spread
from ridepulse.llm.flat import Words, hash_words, split_words, text_bytes, text_slices
from ridepulse.llm.store import stored

# bytes of query text that are searched together; their words travel with every task
QUERY_BYTES = 4 << 20
# word-document pairs that a task indexes together
BLOCK_POSTINGS = 2_000_000


def _word_bytes() -> np.ndarray:
    """Each byte that can be part of a word as itself, all others as a space."""
    table = np.full(256, 32, np.uint8)
    for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
        table[first : last + 1] = np.arange(first, last + 1)
    return table


WORD_BYTES = _word_bytes()


def hashed_words(column: pa.Array) -> tuple[np.ndarray, Words]:
    """A 64-bit hash for each word of each text."""
    flat, offsets = text_bytes(column)
    flat = WORD_BYTES[flat]
    words = split_words(flat, offsets)
    return hash_words(flat, words), words


# --- queries ---------------------------------------------------------------


@dataclass
class Queries:
    """Some queries as arrays: the words of query i are term[bounds[i]:bounds[i + 1]]."""

    rows: list[Row]
    vocabulary: np.ndarray  # hashes of the distinct words, ascending
    term: np.ndarray  # places in the vocabulary
    times: np.ndarray  # how often the query has the word
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: list[Row]) -> Queries:
        hashes, words = hashed_words(pa.array([r.text for r in rows], pa.string()))
        vocabulary, term = np.unique(hashes, return_inverse=True)
        size = max(len(vocabulary), 1)
        pairs, times = np.unique(words.owner * size + term, return_counts=True)
        return cls(rows, vocabulary, pairs % size, times, np.searchsorted(pairs // size, np.arange(len(rows) + 1)))


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    """The distinct queries in blocks of bounded size, so that the driver holds one at a time."""
    rows, size = [], 0
    asked = queries.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    for row in asked.toLocalIterator():
        rows.append(row)
        size += len(row.text)
        if size > QUERY_BYTES:
            yield Queries.of(rows)
            rows, size = [], 0
    if rows:
        yield Queries.of(rows)


# --- documents ---------------------------------------------------------------


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))


def postings(docs: DataFrame, vocabulary: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """Words of each document, and of those in the vocabulary their places and occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                hashes, words = hashed_words(rows.column("text"))
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                pairs, times = np.unique(words.owner[known] * len(vocabulary) + place[known], return_counts=True)
                ends = np.searchsorted(pairs // len(vocabulary), np.arange(rows.num_rows), "right")
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(words.counts),
                        _lists((pairs % len(vocabulary)).astype(np.int32), ends),
                        _lists(times.astype(np.int64), ends),
                    ],
                    ["doc_id", "n", "terms", "times"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<long>")


class Strata:
    """An index over some documents, which come in ascending order of their normaliser."""

    def __init__(self, norm: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray, n_terms: int):
        norms, self.first, sizes = np.unique(norm, return_index=True, return_counts=True)
        self.sizes = sizes
        stratum = np.repeat(np.arange(len(norms)), sizes)
        doc = np.repeat(np.arange(len(norm)), counts)
        order = np.lexsort((times, stratum[doc], terms))
        self.doc, terms, times, stratum = doc[order], terms[order], times[order], stratum[doc][order]
        # a run: the postings of a word in one stratum with equal occurrences
        start = _starts(terms, stratum, times)
        self.run_start, self.run_length = start, np.diff(np.append(start, len(order)))
        seen = times[start]
        self.impact = 1_000_000_000 * seen // (1000 * seen + 8 * norms[stratum[start]])
        # a group: all runs of a word in one stratum, the last of which has the greatest impact
        group = _starts(terms[start], stratum[start])
        self.group_start, self.group_length = group, np.diff(np.append(group, len(start)))
        self.group_stratum = stratum[start][group]
        self.group_best = self.impact[group + self.group_length - 1]
        self.term_groups = np.searchsorted(terms[start][group], np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``top`` documents for a query; equal scores by ascending id."""
        lengths = self.term_groups[terms + 1] - self.term_groups[terms]
        groups = spread(self.term_groups[terms], lengths)
        weight = np.repeat(weights, lengths)
        bound = np.zeros(len(self.sizes), np.int64)
        np.add.at(bound, self.group_stratum[groups], weight * self.group_best[groups])
        visits = np.argsort(-bound, kind="stable")
        visits = visits[bound[visits] > 0]
        turn = np.full(len(self.sizes), -1)
        turn[visits] = np.arange(len(visits))
        order = np.argsort(turn[self.group_stratum[groups]], kind="stable")
        groups, weight = groups[order], weight[order]
        reached = np.searchsorted(turn[self.group_stratum[groups]], np.arange(len(visits) + 1))
        scores = np.zeros(len(ids), np.int64)
        docs = np.zeros(0, np.int64)
        at, step = 0, 1
        while at < len(visits):
            if len(docs) == top and bound[visits[at]] < scores[docs[-1]]:
                break
            end = min(at + step, len(visits))
            opened = slice(reached[at], reached[end])
            runs = spread(self.group_start[groups[opened]], self.group_length[groups[opened]])
            part = np.repeat(weight[opened], self.group_length[groups[opened]]) * self.impact[runs]
            hit = self.doc[spread(self.run_start[runs], self.run_length[runs])]
            np.add.at(scores, hit, np.repeat(part, self.run_length[runs]))
            new = spread(self.first[visits[at:end]], self.sizes[visits[at:end]])
            new = new[scores[new] > 0]
            if len(docs) == top:
                new = new[scores[new] >= scores[docs[-1]]]
            docs = np.concatenate([docs, new])
            docs = docs[np.lexsort((ids[docs], -scores[docs]))][:top]
            at, step = end, step * 2
        return docs, scores[docs]


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where any of the keys changes, the first place included."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))


def _search(queries: Queries, weights: np.ndarray, top: int):
    """Per block of documents, the best of each query."""

    def answers(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, norm, counts, terms, times = map(np.concatenate, zip(*parts))
        index = Strata(norm, counts, terms, times, len(weights))
        asked, found, scores = [], [], []
        for query, (a, b) in enumerate(zip(queries.bounds[:-1], queries.bounds[1:])):
            term = queries.term[a:b]
            docs, score = index.best(term, weights[term] * queries.times[a:b], ids, top)
            asked.append(np.full(len(docs), query))
            found.append(ids[docs])
            scores.append(score)
        arrays = [pa.array(np.concatenate(x).astype(np.int64)) for x in (asked, found, scores)]
        return pa.RecordBatch.from_arrays(arrays, ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times")
            counts = np.diff(terms.offsets.to_numpy())
            ids, norm = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "norm"))
            parts.append((ids, norm, counts, terms.flatten().to_numpy(), times.flatten().to_numpy()))
            size += len(parts[-1][3])
            if size > BLOCK_POSTINGS:
                yield answers(parts)
                parts, size = [], 0
        if parts:
            yield answers(parts)

    return run


# --- the search ----------------------------------------------------------------


def ranked_documents(
    docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``top`` documents of each query: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    A query gets fewer rows if fewer documents score above 0.  Ids of documents are whole numbers.
    """
    item = queries.schema[query_id_col].dataType.simpleString()
    found = [docs.sparkSession.createDataFrame([], f"item_id {item}, rank int, doc_id long, score long")]
    for block in query_blocks(queries, query_id_col, query_text_col):
        if len(block.vocabulary):
            ids = docs.sparkSession.createDataFrame([(k, row.id) for k, row in enumerate(block.rows)], f"query long, item_id {item}")
            best = _answered(docs, block, top, id_col, text_col).join(F.broadcast(ids), "query")
            found.append(best.select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def _answered(docs: DataFrame, queries: Queries, top: int, id_col: str, text_col: str) -> DataFrame:
    """Ranks for one block of queries, which are called by their number."""
    index = stored(postings(docs, queries.vocabulary, id_col, text_col), "postings").where("n > 0")
    filled, words = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(queries.vocabulary), np.int64)
    for term, number in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = number
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
    norm = F.expr(f"25 + (75 * n * {filled}L) div {max(words, 1)}L")
    # sorted here, so that blocks hold whole strata; nothing is sent between machines
    sorted_docs = index.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", norm.alias("norm"), "terms", "times").sortWithinPartitions("norm")
    best = sorted_docs.mapInArrow(_search(queries, weights, top), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
