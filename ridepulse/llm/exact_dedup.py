"""Exact duplicates: texts that are equal once runs of white space are one space.

Rows are grouped by a 128-bit digest of the normalised text.  Inside a digest
group the texts themselves are grouped byte for byte, so two texts whose
digests collide stay apart.  Copies within one input partition collapse before
the shuffle: a text that makes up a third of the corpus costs one row per
partition, not one per copy.  The way back from a text to its documents joins
on both hashes and moves no text.

Defined cases: a null text counts as empty; all empty texts are copies of each
other.  Null ids sort last, so such a row stays only if no copy has an id.
Repeated rows (same id, same text) count separately in ``group_size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=F.md5) -> DataFrame:
    """One row per document: which copy of its text stays.

    Returns ``doc_id``, ``keep_id`` (smallest id with an equal text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    ``digest`` maps the text's bytes to the grouping key.
    """
    body = F.encode("body", "UTF-8")
    rows = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    keyed = rows.select("doc_id", "body", digest(body).alias("digest"))
    texts = (
        keyed.groupBy("digest", "body")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.sha2(body, 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = keyed.select("doc_id", "digest", F.sha2(body, 256).alias("text_sha256"))
    return members.join(texts, ["digest", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies of a text, columns unchanged.

    Of rows that repeat both id and text, one stays.
    """
    body = F.encode(normalised(F.col(text_col)), "UTF-8")
    marked = docs.withColumn("__sha256", F.sha2(body, 256))
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.col("doc_id").alias("__keep_id"), F.col("text_sha256").alias("__keep_sha256")
    )
    same = marked[id_col].eqNullSafe(kept["__keep_id"]) & (marked["__sha256"] == kept["__keep_sha256"])
    return marked.join(kept, same, "left_semi").dropDuplicates([id_col, "__sha256"]).drop("__sha256")
