"""The operators applied to the stored tables: ``query(spark, base_dir)``.

Texts, token ids and spans are reduced to counts and digests here, which two runs or two
implementations can compare cheaply.  Tokenizer files lie in ``tokenizer_dir``, by default
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm import bpe, exact_dedup, licenses, ngram_join, packing, personal_data, quality, rank_queue, ranked_search, token_counts
from ridepulse.llm import fingerprints as prints
from ridepulse.llm.store import documents_path


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which copy of each text stays, for every document."""
    return exact_dedup.exact_duplicates(spark.read.parquet(documents_path(base_dir)))


EXACT_DUPLICATES_SQL = """
WITH normal AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM normal WINDOW same AS (PARTITION BY body)
"""


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share 90% of their three-word shingles."""
    return ngram_join.similar_documents(spark.read.parquet(documents_path(base_dir)), size=3, percent=90)


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(documents_path(base_dir)).select("doc_id", "text")


def _vocabulary(tokenizer_dir: str | None, name: str) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out for measuring it."""
    docs = _texts(spark, base_dir)
    held_out = quality.held_out(F.col("doc_id"))
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out)
    scored = quality.with_quality(docs, quality.fit_quality(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted")
    )


def encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text decoded from them, as digests."""
    vocabulary = _vocabulary(tokenizer_dir, "byte_bpe_50k.json")
    tokens = bpe.with_tokens(_texts(spark, base_dir), vocabulary)
    return bpe.with_text(tokens, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in training sequences of up to 4096 tokens."""
    pieces = packing.pack(_texts(spark, base_dir), _vocabulary(tokenizer_dir, "word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    docs = _texts(spark, base_dir)
    found = personal_data.find_personal_data(docs, personal_data.learn_spans(docs))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    patterns = personal_data.KINDS[:4]
    base = F.filter("spans", lambda s: s.kind.isin(*patterns))
    return found.select(
        "doc_id", *map(number, patterns), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited version and to the next document."""
    return prints.fingerprints(_texts(spark, base_dir))


def unigram_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_texts(spark, base_dir), token_counts.Pieces.read(path))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses that documents name."""
    return licenses.scan_licenses(_texts(spark, base_dir), licenses.notices(spark))


def best_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, to find leaked test questions."""
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return ranked_search.ranked_documents(_texts(spark, base_dir), items, top=10)


def rank_encoded_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Ids of every document in a vocabulary for many languages and the bytes decoded from them, as digests."""
    ranks = rank_queue.Ranks.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = rank_queue.with_rank_tokens(_texts(spark, base_dir), ranks)
    return rank_queue.with_token_bytes(tokens, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
