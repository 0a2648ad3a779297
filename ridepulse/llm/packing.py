"""Packing documents into training sequences of related text, with next to no padding.

Documents are packed shard by shard, a shard being a run of neighbouring rows of one
input partition.  Each shard has an inverted index with BM25 weights.  The first unused
document seeds a sequence; the index returns its unused neighbours, best first, and they
fill the window.  A document that doesn't fit is cut, and its rest seeds the next
sequence.  What is left at the end of a partition forms sequences whose lengths are
powers of two, which need no padding.

Document frequencies and the average length cover the whole corpus.  Words are hashed to
``TERMS`` terms, so these statistics have the same size for any corpus.  Nothing is
shuffled but those counts; to have related documents meet, store them near each other.

Null texts count as empty: such a document consists of the end mark alone.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.bpe import REMEMBERED, Vocabulary, spread
from ridepulse.llm.flat import hash_words, split_words, text_bytes, text_slices

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
TERMS = 1 << 16
K1, B = 1.2, 0.75
SHARD_BYTES = 4 << 20


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all texts as numbers, the range of each text, and the words that the numbers stand for."""
    lists = pc.ascii_split_whitespace(column.fill_null(""))
    coded = lists.flatten().dictionary_encode()
    numbers, bounds = coded.indices.to_numpy().astype(np.int64), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    # white space at either end of a text leaves an empty word there
    real = numbers != pc.index(coded.dictionary, "").as_py()
    return numbers[real], np.concatenate([[0], np.cumsum(real)])[bounds], coded.dictionary


def word_terms(words: pa.Array) -> np.ndarray:
    """The term of each word: its hash, with A-Z read as a-z."""
    flat, offsets = text_bytes(words)
    whole = split_words(flat, offsets)
    out = np.zeros(len(words), np.int64)
    out[whole.owner] = (hash_words(flat, whole) % np.uint64(TERMS)).astype(np.int64)
    return out


def term_counts(numbers: np.ndarray, bounds: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences, for each term of each text, ordered by text."""
    cell, counts = np.unique(
        np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * TERMS + word_terms(words)[numbers], return_counts=True
    )
    return cell // TERMS, cell % TERMS, counts


@dataclass
class Statistics:
    """What BM25 needs to know of the corpus."""

    documents: int
    words: int
    frequency: np.ndarray  # documents that have each term

    @property
    def rarity(self) -> np.ndarray:
        return np.log(1 + (self.documents - self.frequency + 0.5) / (self.frequency + 0.5))


def _partial_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frequency, documents, length = np.zeros(TERMS, np.int64), 0, 0
    for batch in batches:
        for rows in text_slices(batch, "text"):
            numbers, bounds, words = distinct_words(rows.column("text"))
            frequency += np.bincount(term_counts(numbers, bounds, words)[1], minlength=TERMS)
            documents += rows.num_rows
            length += len(numbers)
    found = np.flatnonzero(frequency)
    terms = np.concatenate([found, [-1, -2]])  # -1: documents, -2: words
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms), pa.array(np.concatenate([frequency[found], [documents, length]]))], ["term", "n"]
    )


def corpus_statistics(docs: DataFrame, text_col: str = "text") -> Statistics:
    """Count documents, words and each term's documents over the whole table."""
    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(_partial_statistics, "term long, n long")
    found = {r.term: r.n for r in partial.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    frequency = np.zeros(TERMS)
    for term, n in found.items():
        if term >= 0:
            frequency[term] = n
    return Statistics(found.get(-1, 0), found.get(-2, 0), frequency)


class WordEncoder:
    """Token ids under a lower-case vocabulary with word ends; remembers the words of a task."""

    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.vocabulary = vocabulary
        self.pieces = regex.compile(PIECES + "|\n").findall
        marks = sorted(vocabulary.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words without special tokens, and their numbers."""
        text = unicodedata.normalize("NFC", "\n".join(words) + "\n")
        # letter by letter, as sigma has another lower case at the end of a word
        text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
        found = self.pieces(text)
        number: dict[str, int] = {}
        rows = np.array([number.setdefault(p, len(number)) for p in found], np.int64)
        breaks = rows == number["\n"]
        number["\n"] = number.pop("\n")
        pieces = sorted(number, key=number.get)
        ids, lengths = self.vocabulary.encode_words([b"" if p == "\n" else p.encode() for p in pieces])
        starts = np.cumsum(lengths) - lengths
        word = np.cumsum(breaks) - breaks
        return ids[spread(starts[rows], lengths[rows])], np.bincount(word, lengths[rows], len(words)).astype(np.int64)

    def _learn(self, words: list[str]) -> None:
        marked = [w for w in words if self.marks and "<|" in w and self.marks.search(w)]
        if marked:
            skip = set(marked)
            words = [w for w in words if w not in skip]
        ids, lengths = self._plain(words) if words else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for word in marked:
            parts = self.marks.split(word)
            own = [[self.vocabulary.special[p]] if k % 2 else self._plain([p])[0] for k, p in enumerate(parts)]
            ids, lengths = np.concatenate([ids, *own]).astype(np.int64), np.append(lengths, sum(map(len, own)))
        self.known.update(zip([*words, *marked], range(len(self.known), len(self.known) + len(lengths))))
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])

    def encode(self, numbers: np.ndarray, bounds: np.ndarray, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        words = words.to_pylist()
        if fresh := [w for w in words if w not in self.known]:
            self._learn(fresh)
        rows = np.array([self.known[w] for w in words], np.int64)[numbers]
        lengths = self.lengths[rows]
        ids = self.ids[spread((np.cumsum(self.lengths) - self.lengths)[rows], lengths)]
        return ids, np.diff(np.concatenate([[0], np.cumsum(lengths)])[bounds])


class Index:
    """BM25 over the documents of one shard."""

    def __init__(self, text: np.ndarray, term: np.ndarray, counts: np.ndarray, lengths: np.ndarray, corpus: Statistics):
        mean = corpus.words / max(corpus.documents, 1) or 1
        damped = counts + K1 * (1 - B + B * lengths[text] / mean)
        weight = corpus.rarity[term] * counts * (K1 + 1) / damped
        order = np.argsort(term, kind="stable")
        self.text, self.weight = text[order], weight[order]
        self.ends = np.searchsorted(term[order], np.arange(TERMS + 1))
        self.terms, self.bounds = term, np.searchsorted(text, np.arange(len(lengths) + 1))

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents of the shard, most related to the seed first."""
        terms = self.terms[self.bounds[seed] : self.bounds[seed + 1]]
        at = spread(self.ends[terms], self.ends[terms + 1] - self.ends[terms])
        score = np.bincount(self.text[at], self.weight[at], len(used))
        free = np.flatnonzero(~used)
        return free[np.argsort(-score[free], kind="stable")]


def shard_order(lengths: np.ndarray, index: Index, window: int, begun: int) -> list[int]:
    """The order in which a shard's documents follow each other.

    ``begun`` tokens of the current window are taken already.  The document that
    crosses the end of a window asks for the neighbours that fill the next one.
    """
    used = np.zeros(len(lengths), bool)
    order, place, seed, free = [], begun, None, 0
    while len(order) < len(lengths):
        if seed is None:
            while used[free]:
                free += 1
            seed = free
            used[seed] = True
            order.append(seed)
            place += int(lengths[seed])
        room = -place % window
        if room:
            for near in index.neighbours(seed, used):
                used[near] = True
                order.append(int(near))
                place += int(lengths[near])
                room -= int(lengths[near])
                if room <= 0:
                    seed = int(near)
                    break
        if not room:
            seed = None
    return order


def lay(pieces: list[tuple], place: int, sizes: Iterator[tuple[int, int]]) -> Iterator[tuple]:
    """Cut (id, first token, tokens of the document, bytes) where sequences end.

    ``sizes`` gives number and length of each sequence; the first has ``place`` tokens already.
    """
    sequence, size = next(sizes)
    for doc_id, start, whole, data in pieces:
        while data:
            if place == size:
                (sequence, size), place = next(sizes), 0
            taken = min(len(data) // 4, size - place)
            yield doc_id, start, taken, whole, sequence, place, data[: taken * 4]
            data, start, place = data[taken * 4 :], start + taken, place + taken


_PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _columns(pieces: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 6 + [pa.binary()]
    columns = list(zip(*pieces)) if pieces else [[]] * 7
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack(
    docs: DataFrame, vocabulary: Vocabulary, end_mark: int = 2, window: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens (a power of two).

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's;
    ``doc_tokens`` includes the end mark; ``ids`` holds unsigned little-endian 32-bit ids.
    """
    corpus = corpus_statistics(docs, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        first = TaskContext.get().partitionId() << 32
        place, rest = 0, []
        for batch in batches:
            for rows in text_slices(batch, "text", SHARD_BYTES):
                numbers, bounds, words = distinct_words(rows.column("text"))
                ids, counts = encoder.encode(numbers, bounds, words)
                data = np.insert(ids, np.cumsum(counts), end_mark).astype("<u4").tobytes()
                lengths = counts + 1
                ends = np.cumsum(lengths) * 4
                index = Index(*term_counts(numbers, bounds, words), np.diff(bounds), corpus)
                keys = rows.column("doc_id").to_pylist()
                order = shard_order(lengths, index, window, place % window)
                new = [(keys[d], 0, int(lengths[d]), data[ends[d] - lengths[d] * 4 : ends[d]]) for d in order]
                # the last sequence stays open until it is full
                sizes = ((first + k, window) for k in range(place // window, 1 << 32))
                pieces = list(lay(rest + new, 0, sizes))
                place += int(lengths.sum())
                still = first + place // window
                rest = [(p[0], p[1], p[3], p[6]) for p in pieces if p[4] == still]
                yield _columns([p for p in pieces if p[4] != still])
        sizes = [1 << k for k in reversed(range(window.bit_length())) if (place % window) >> k & 1]
        if sizes:
            yield _columns(list(lay(rest, 0, iter([(first + place // window + k, n) for k, n in enumerate(sizes)]))))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, _PIECE)
