"""Cleaning a table of documents for training, stage by stage.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps with
their columns; the last returns training sequences.  Every stage's result is
written before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.llm.bpe import Vocabulary
from ridepulse.llm.exact_dedup import drop_exact_duplicates
from ridepulse.llm.ngram_join import drop_similar_documents
from ridepulse.llm.packing import pack
from ridepulse.llm.personal_data import learn_spans, redact_personal_data
from ridepulse.llm.quality import KEEP_FROM, fit_quality, with_quality
from ridepulse.llm.store import documents_path, stored


def good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the quality labels takes for good."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    scored = with_quality(docs, fit_quality(docs, labels), output_col="__quality")
    return scored.where(F.col("__quality") >= KEEP_FROM).drop("__quality")


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text stays."""
    return drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return drop_similar_documents(docs, size=5, percent=80)


def private_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Personal data and secrets give way to their kind; ``n_chars`` follows the text."""
    clean = redact_personal_data(docs, learn_spans(docs))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")) if "n_chars" in docs.columns else clean


def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sequences of up to 4096 tokens, as pieces of documents with their token ids."""
    return pack(docs, Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", exact_copies),
    ("n-gram jaccard join", near_copies),
    ("personal data", private_data),
    ("packing", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order, from the stored documents."""
    docs = spark.read.parquet(documents_path(base_dir))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, base_dir)
