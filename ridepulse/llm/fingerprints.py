"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases by looking only at nearby characters, the phrases are
named, and the names are cut into longer phrases in the same way.  So two texts that share
a passage share the names inside it, wherever it stands.

One level works like this.  Runs of one symbol become one symbol.  Deterministic coin
tossing then replaces each symbol by the lowest bit in which it differs from the one
before; after four tosses neighbours still differ but only six labels are left, and every
local maximum starts a phrase of two to about a dozen symbols.

The fingerprint keeps the ``SKETCH`` smallest names of the second level (about a dozen
characters each), and of the first level too where a text has few of them.  The likeness of
two fingerprints estimates the Jaccard similarity of their phrases.  The empty text has the
empty fingerprint, which is like itself only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.flat import mix, sort_sets, text_slices

SKETCH = 64
FEW_PHRASES = 16

_LOW_BIT = np.array([8 if not x else (x & -x).bit_length() - 1 for x in range(256)], np.uint8)


def _toss(labels: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit that differs from the label before, plus that bit."""
    before = np.concatenate([labels[:1] ^ labels.dtype.type(1), labels[:-1]])
    differ = labels ^ before
    if labels.dtype == np.uint8:
        low = _LOW_BIT[differ]
        return 2 * low + (labels >> low & 1)
    low = np.bitwise_count((differ & -differ) - labels.dtype.type(1)).astype(np.uint8)
    return 2 * low + (labels >> low.astype(labels.dtype) & labels.dtype.type(1)).astype(np.uint8)


def parse(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of every text, and each text's range; neighbours in a text may be equal."""
    n = len(symbols)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    heads = np.zeros(n, bool)
    heads[bounds[:-1][np.diff(bounds) > 0]] = True
    new = heads.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, n)).astype(np.uint64)
    runs = mix(symbols[starts] + (lengths - np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
    heads = heads[starts]
    labels = _toss(runs.astype(np.uint32))
    for _ in range(3):
        labels = _toss(labels)
    # the first symbols of a text have been compared with another text
    lead = np.flatnonzero(heads)
    for k in range(5):
        inside = lead[lead + k < len(labels)] + k
        labels[inside] = (runs[inside] % np.uint64(3)).astype(np.uint8) * 2
    peak = np.zeros(len(labels), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    peak[lead[1:] - 1] = False  # nor may the last symbol look at the next text
    cut = heads | peak
    first = np.flatnonzero(cut)
    place = (np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))).astype(np.uint64)
    names = mix(np.add.reduceat(mix(runs + place * np.uint64(0xD1342543DE82EF95)), first))
    return names, np.searchsorted(starts[first], bounds)


def sketches(texts: list[str]) -> list[np.ndarray]:
    """The fingerprint of each text as ascending 32-bit numbers."""
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    symbols = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    short, short_bounds = parse(symbols, bounds)
    names, name_bounds = parse(short, short_bounds)
    names, name_bounds = sort_sets(mix(names) >> np.uint64(32), name_bounds)
    out = []
    for k in range(len(texts)):
        own = names[name_bounds[k] : name_bounds[k + 1]]
        if len(own) < FEW_PHRASES:
            own = np.union1d(own, mix(short[short_bounds[k] : short_bounds[k + 1]] + np.uint64(1)) >> np.uint64(32))
        out.append(own[:SKETCH])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of the phrases behind two fingerprints, 0 to 1."""
    if not len(a) and not len(b):
        return 1.0
    both = np.sort(np.concatenate([a, b]))
    new = np.concatenate([[True], both[1:] != both[:-1]])
    total = min(int(new.sum()), SKETCH)
    last = both[new][total - 1]
    return float(np.count_nonzero(~new & (both <= last)) / total)


def written(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def with_next(text: str, following: str) -> str:
    """The text with its last half replaced by the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _dealt(edges: np.ndarray):
    """Give each row its range of ids; the largest of a range also ends the range above it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            group = np.searchsorted(edges, ids)
            last = np.flatnonzero(edges[group] == ids)
            rows = batch.take(pa.array(np.concatenate([np.arange(len(ids)), last])))
            group = np.concatenate([group, (group[last] + 1) % len(edges)])
            copy = np.arange(len(group)) >= len(ids)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(group), pa.array(copy)], ["doc_id", "text", "group", "copy"])

    return run


def _largest(limits: np.ndarray):
    """The largest id of each range in a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.sort(batch.column("doc_id").to_numpy())
            part = np.searchsorted(limits, ids.astype(np.float64))
            last = np.flatnonzero(np.diff(part, append=len(limits) + 1))
            yield pa.RecordBatch.from_arrays([pa.array(part[last]), pa.array(ids[last])], ["range", "doc_id"])

    return run


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each row and its edited text; the row after it in the stream is the next document."""
    held = None
    for batch in batches:
        for rows in text_slices(batch, "text"):
            ids, copies = rows.column("doc_id").to_pylist(), rows.column("copy").to_pylist()
            texts = [t or "" for t in rows.column("text").to_pylist()]
            own = sketches(texts)
            if held:
                ids, copies, texts, own = [held[0], *ids], [held[1], *copies], [held[2], *texts], [held[3], *own]
            held = ids[-1], copies[-1], texts[-1], own[-1]
            at = [k for k in range(len(ids) - 1) if not copies[k]]
            edited = [with_next(texts[k], texts[k + 1]) for k in at]
            changed = sketches(edited)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([ids[k] for k in at], pa.int64()),
                    pa.array([len(texts[k]) for k in at], pa.int64()),
                    pa.array([hashlib.sha256(e.encode("utf-8", "surrogatepass")).hexdigest() for e in edited], pa.string()),
                    pa.array([written(own[k]) for k in at], pa.string()),
                    pa.array([written(c) for c in changed], pa.string()),
                    pa.array([likeness(own[k], c) for k, c in zip(at, changed)], pa.float64()),
                    pa.array([likeness(own[k], own[k + 1]) for k in at], pa.float64()),
                ],
                [part.split()[0] for part in _RESULT.split(", ")],
            )


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version, and compare both and the next document.

    The next document is the one with the next smaller id; after the smallest comes the
    largest.  The edited text has its last half replaced by the start of the next document.
    Null texts count as empty; rows without an id have no place in the order and are left
    out; rows that repeat an id follow each other by text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    # quantiles are floating-point numbers, which can't tell large ids apart, so each range
    # between them is then named by the largest id in it
    limits = np.unique(rows.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges))
    largest = rows.select("doc_id").mapInArrow(_largest(limits), "range long, doc_id long")
    edges = np.array(sorted(row[1] for row in largest.groupBy("range").agg(F.max("doc_id")).collect()), np.int64)
    if not len(edges):
        return docs.sparkSession.createDataFrame([], _RESULT)
    dealt = rows.mapInArrow(_dealt(edges), "doc_id long, text string, group long, copy boolean")
    ordered = dealt.repartition("group").sortWithinPartitions("group", "copy", F.desc("doc_id"), "text")
    return ordered.mapInArrow(_compare, _RESULT)
