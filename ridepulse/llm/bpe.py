"""Byte-level BPE: texts to token ids and back, with ids equal to the tokenizers library's.

A task collects the distinct words of a slice of texts and encodes the new ones
together.  Their symbols lie in one flat array.  Each round looks up the rank of
changed neighbour pairs by binary search over the sorted pair keys, takes the lowest
rank of every word and merges that pair wherever it stands in the word.  Words that
have nothing left to merge drop out.

Special tokens written out in a text become their ids, as in the library.  Null texts
count as empty and have no ids; a null list decodes to an empty text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ridepulse.llm.flat import text_slices

# how byte-level vocabularies split a text into words
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
# distinct words that a task remembers before it starts afresh
REMEMBERED = 1_500_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in order for
    the characters from code point 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in plain else next(other)) for b in range(256)]


@dataclass
class Vocabulary:
    """A BPE vocabulary as arrays: small enough to travel with every task."""

    first: np.ndarray  # id of each single byte
    last: np.ndarray  # its id at the end of a word
    keys: np.ndarray  # left * size + right of each mergeable pair, ascending
    ranks: np.ndarray
    merged: np.ndarray
    size: int
    special: dict[str, int]
    token_bytes: np.ndarray  # the bytes of all tokens, one after the other
    token_ends: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a tokenizer file of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        ids, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
        ending = tokenizer["model"].get("end_of_word_suffix") or ""
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        letters = byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        byte_of = {letter: b for b, letter in enumerate(letters)}
        written = [b""] * size
        for token, i in ids.items():
            written[i] = bytes(byte_of[c] for c in token)
        for token, i in special.items():
            written[i] = token.encode()
        return cls(
            np.array([ids[c] for c in letters]), np.array([ids[c + ending] for c in letters]), keys[order], order.astype(np.int32),
            np.array([ids[a + b] for a, b in pairs])[order], size, special,
            np.frombuffer(b"".join(written), np.uint8), np.cumsum([len(w) for w in written]),
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of neighbour pairs; ``NO_RANK`` where a pair can't merge."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = self.keys[at] == key
        return np.where(found, self.ranks[at], NO_RANK), self.merged[at]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word."""
        lengths = np.array([len(w) for w in words], np.int64)
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbol = self.first[flat]
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbol[ends] = self.last[flat[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        out_symbol, out_word = [], []
        rank, merged = self._neighbours(symbol, word)
        while len(symbol):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.append(starts, len(word)))
            low = np.minimum.reduceat(rank, starts)
            done = np.repeat(low == NO_RANK, sizes)
            if done.any():
                out_symbol.append(symbol[done])
                out_word.append(word[done])
                on = ~done
                symbol, word, rank, merged, low = symbol[on], word[on], rank[on], merged[on], np.repeat(low, sizes)[on]
            else:
                low = np.repeat(low, sizes)
            hit = np.flatnonzero(rank == low)
            # of pairs that overlap, as in "aaa", every second one merges
            new = np.concatenate([[True], np.diff(hit) > 1]) if len(hit) else np.zeros(0, bool)
            hit = hit[(hit - hit[new][np.cumsum(new) - 1]) % 2 == 0] if len(hit) else hit
            symbol[hit] = merged[hit]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            place = np.cumsum(keep) - 1
            symbol, word, rank, merged = symbol[keep], word[keep], rank[keep], merged[keep]
            near = np.zeros(len(symbol), bool)
            near[place[hit]] = near[np.maximum(place[hit] - 1, 0)] = True
            changed = np.flatnonzero(near)
            rank[changed], merged[changed] = self._neighbours(symbol, word, changed)
        if not out_word:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word = np.concatenate(out_word)
        return np.concatenate(out_symbol)[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _neighbours(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray | None = None):
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, merged = self.rank(symbol[at], symbol[after])
        rank[(word[at] != word[after]) | (after == at)] = NO_RANK
        return rank, merged


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of many ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Encoder:
    """Encodes texts within one task and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.vocabulary = vocabulary
        self.words = regex.compile(WORDS).findall
        marks = sorted(vocabulary.special, key=len, reverse=True)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        self.known = {("special", mark): k for k, mark in enumerate(special)}
        self.ids = np.array(list(special.values()), np.int64)
        self.lengths = np.ones(len(special), np.int64)

    def split(self, text: str) -> list:
        if not self.marks or not self.marks.search(text):
            return self.words(text)
        parts = self.marks.split(text)
        out: list = []
        for k, part in enumerate(parts):
            out += [("special", part)] if k % 2 else self.words(part)
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        split = [self.split(t) for t in texts]
        known = self.known
        fresh = {w for words in split for w in words if w not in known}
        if fresh:
            fresh = list(fresh)
            ids, lengths = self.vocabulary.encode_words([w.encode() for w in fresh])
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        rows = np.array([known[w] for words in split for w in words], np.int64)
        ends = np.cumsum(self.lengths)
        lengths = self.lengths[rows]
        ids = self.ids[spread(ends[rows] - lengths, lengths)]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum([len(s) for s in split])])]
        return ids, np.diff(bounds)


def with_tokens(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", output_col: str = "ids") -> DataFrame:
    """The columns without the text, and ``output_col``: the text's token ids."""
    kept = [c for c in docs.columns if c != text_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for rows in text_slices(batch, text_col):
                ids, counts = encoder.encode([t or "" for t in rows.column(text_col).to_pylist()])
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), lists], [*kept, output_col])

    fields = [docs.schema[c] for c in kept]
    return docs.mapInArrow(run, T.StructType([*fields, T.StructField(output_col, T.ArrayType(T.IntegerType()))]))


def with_text(tokens: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", output_col: str = "text") -> DataFrame:
    """All columns and ``output_col``: the text of the token ids, special tokens included.

    Bytes that form no character become the replacement character.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.diff(np.concatenate([[0], vocabulary.token_ends]))
        starts = vocabulary.token_ends - lengths
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                lists = rows.column(ids_col)
                counts = np.array([n or 0 for n in pc.list_value_length(lists).to_pylist()])
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                flat = vocabulary.token_bytes[spread(starts[ids], lengths[ids])].tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.cumsum(counts)]
                texts = [flat[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends[:-1]], ends)]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, output_col]
                )

    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField(output_col, T.StringType())]))
