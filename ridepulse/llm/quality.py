"""How good a document's text is, learned from labelled documents.

Sixteen measures of the whole text feed an additive model (``additive_model``): its
length, the shares of kinds of characters and words, and how much words, word runs
and lines repeat.  Nothing but the text is read.

The model is fitted on at most ``max_rows`` labelled documents, those with the
smallest hash of their id, so the fit needs the same memory at every corpus size.
Null texts count as empty and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.additive_model import AdditiveModel, fit
from ridepulse.llm.flat import hash_runs, hash_words, sort_sets, split_words, text_bytes, text_slices

MAX_LABELLED = 20_000
# documents with this score or a higher one count as good
KEEP_FROM = 0.3
FEATURES = (
    "log_bytes", "log_words", "upper", "digit", "space", "symbol", "beyond_ascii", "word_length", "symbol_ends",
    "bare_symbols", "distinct_words", "distinct_runs", "log_lines", "distinct_lines", "top_byte", "sentence_ends",
)


def _kinds() -> np.ndarray:
    """One column per kind of byte: upper case, digit, white space, symbol, beyond ASCII, sentence end."""
    byte = np.arange(256)
    upper, digit = (byte >= 65) & (byte <= 90), (byte >= 48) & (byte <= 57)
    space = (byte == 32) | ((byte >= 9) & (byte <= 13))
    lower, wide = (byte >= 97) & (byte <= 122), byte >= 128
    stop = np.isin(byte, np.frombuffer(b".,;:?'\"-", np.uint8))
    return np.stack([upper, digit, space, ~(upper | digit | space | lower | wide | stop), wide, byte == 46], 1)


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; shares of nothing are 0."""
    flat, offsets = text_bytes(column)
    n, size = len(column), np.diff(offsets)
    words = split_words(flat, offsets)
    count = words.counts

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    kinds = _kinds()
    upper, digit, space, symbol, wide, stop = (per_text(kinds[:, k][flat], offsets) for k in range(6))
    symbols = kinds[:, 3]
    ends = symbols[flat[words.ends - 1]]
    bare = ends & (words.ends - words.starts == 1)
    hashes = hash_words(flat, words)
    runs, run_bounds = hash_runs(hashes, words.bounds, 3)
    lines = _lines(flat, offsets)
    line_hashes = hash_words(flat, lines)
    top = np.array([np.bincount(flat[a:b], minlength=1).max() if b > a else 0 for a, b in zip(offsets[:-1], offsets[1:])])
    return np.stack(
        [
            np.log1p(size), np.log1p(count), share(upper, size), share(digit, size), share(space, size), share(symbol, size),
            share(wide, size), share(size - space, count), share(per_text(ends, words.bounds), count),
            share(per_text(bare, words.bounds), count), share(np.diff(sort_sets(hashes, words.bounds)[1]), count),
            share(np.diff(sort_sets(runs, run_bounds)[1]), np.diff(run_bounds)), np.log1p(lines.counts),
            share(np.diff(sort_sets(line_hashes, lines.bounds)[1]), lines.counts), share(top, size), share(stop, count),
        ],
        1,
    ).reshape(n, len(FEATURES))


def _lines(flat: np.ndarray, offsets: np.ndarray):
    """Non-empty lines, found as words of a copy that has no other white space."""
    only_breaks = np.where((flat == 32) | ((flat >= 9) & (flat <= 13) & (flat != 10)), np.uint8(95), flat)
    return split_words(only_breaks, offsets)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch, "text"):
            found = text_features(rows.column("text"))
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES)), pa.array(found.ravel())
            )
            yield pa.RecordBatch.from_arrays([rows.column("label"), lists], ["label", "features"])


def fit_quality(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    max_rows: int = MAX_LABELLED,
) -> AdditiveModel:
    """Learn from the documents that ``labels(id, label)`` marks 0 or 1; rows without a label are left out."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label IN (0, 1)")
    known = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    rows = texts.select("label", "text").mapInArrow(_features, "label int, features array<double>").toPandas()
    features = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    order = np.lexsort(np.column_stack([features, rows["label"]]).T)  # the same fit however the rows arrive
    return fit(features[order], rows["label"].to_numpy(np.float64)[order])


def with_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", output_col: str = "score") -> DataFrame:
    """All columns and ``output_col``, the probability (0 to 1) that the text is good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_col):
                score = pa.array(model.score(text_features(rows.column(text_col))))
                yield pa.RecordBatch.from_arrays([*rows.columns, score], [*rows.schema.names, output_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(output_col, T.DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all ids, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0
