"""Byte-level BPE for vocabularies given as ranks, in nearly linear time for words of any length.

A text is cut into words, and each word merges its neighbouring pieces, lowest rank first
and leftmost among equals.  The pieces form a linked list.  Pairs that can merge wait in a
queue ordered by rank and place.  A merge leaves the entries of its neighbours stale; they
are skipped when their turn comes.

Ids equal those of the tiktoken library without special tokens.  Letters and digits that
Unicode gained after version 16 may be cut differently.  Null texts count as empty and have
no ids; a null list decodes to no bytes.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridepulse.llm.bpe import WORDS, spread
from ridepulse.llm.flat import text_slices

# distinct words that a task remembers before it starts afresh
REMEMBERED = 1_000_000


@dataclass
class Ranks:
    """A vocabulary: the rank of each token's bytes, which is also its id."""

    of: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> Ranks:
        """Read a tiktoken file: a line per token with its bytes in base64 and its rank."""
        with open(path, "rb") as file:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)})

    @property
    def size(self) -> int:
        return max(self.of.values(), default=-1) + 1

    def written(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all tokens in one array, and where those of each id start and how many they are."""
        tokens = [b""] * self.size
        for token, rank in self.of.items():
            tokens[rank] = token
        lengths = np.array([len(t) for t in tokens], np.int64)
        return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths


class RankQueue:
    """Encodes words by merging their pairs of pieces in the order of their ranks."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks.of

    def encode(self, word: bytes) -> list[int]:
        """Ids of one word.

        An entry of the queue is one number, rank * length + position, so that comparing
        two entries is cheap.  Memory is about 150 bytes for each byte of the word.
        """
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        rank_of, n = ranks.get, len(word)
        after = list(range(1, n + 1))  # where the next piece starts
        before = list(range(-1, n - 1))
        pair = [rank_of(word[at : at + 2], -1) for at in range(n - 1)]  # rank of the pair of pieces that starts here
        pair.append(-1)
        queue = [rank * n + at for at, rank in enumerate(pair) if rank >= 0]
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), n)
            if pair[at] != rank:
                continue  # stale: one of the two pieces has merged otherwise
            gone = after[at]
            end = after[at] = after[gone]
            pair[gone] = pair[at] = -1
            if end < n:
                before[end] = at
                rank = pair[at] = rank_of(word[at : after[end]], -1)
                if rank >= 0:
                    heappush(queue, rank * n + at)
            if at:
                at = before[at]
                rank = pair[at] = rank_of(word[at:end], -1)
                if rank >= 0:
                    heappush(queue, rank * n + at)
        ids, at = [], 0
        while at < n:
            ids.append(ranks[word[at : after[at]]])
            at = after[at]
        return ids


class KnownWords(dict):
    """The ids of each word met so far, as the bytes of 32-bit numbers; new words are encoded when asked for."""

    def __init__(self, ranks: Ranks):
        self.encode = RankQueue(ranks).encode

    def __missing__(self, word: str) -> bytes:
        found = self[word] = array("i", self.encode(word.encode())).tobytes()
        return found


def with_rank_tokens(docs: DataFrame, ranks: Ranks, text_col: str = "text", output_col: str = "ids") -> DataFrame:
    """The columns without the text, and ``output_col`` with the text's token ids.

    An input column that is already called ``output_col`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text_col, output_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        words = regex.compile(WORDS).findall
        known = KnownWords(ranks)
        for batch in batches:
            for rows in text_slices(batch, text_col):
                if len(known) > REMEMBERED:
                    known.clear()
                texts = rows.column(text_col).to_pylist()
                ids = [b"".join(map(known.__getitem__, words(text or ""))) for text in texts]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), lists], [*kept, output_col])

    fields = [docs.schema[c] for c in kept]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(output_col, T.ArrayType(T.IntegerType()))]))


def with_token_bytes(tokens: DataFrame, ranks: Ranks, ids_col: str = "ids", output_col: str = "decoded") -> DataFrame:
    """All columns and ``output_col``: the bytes that the token ids stand for.

    They need not be valid UTF-8, as a token may end within a character.  An input
    column that is already called ``output_col`` is replaced.
    """
    kept = [c for c in tokens.columns if c != output_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, starts, lengths = ranks.written()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                lists = rows.column(ids_col)
                counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
                ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                written = flat[spread(starts[ids], lengths[ids])].tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
                decoded = pa.array([written[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), decoded], [*kept, output_col])

    fields = [tokens.schema[c] for c in kept]
    return tokens.mapInArrow(run, T.StructType([*fields, T.StructField(output_col, T.BinaryType())]))
