"""Each stage of the corpus pipeline on stored documents and a few made-up ones."""

import random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from tests.conftest import data_dir

BASE = data_dir("sf0.001")
STAGE = dict(STAGES)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{BASE}/documents.parquet")


def with_texts(docs, texts):
    """Made-up texts added to the documents, with ids from a million on."""
    rows = [(10**6 + k, text, "en", "test", len(text or "")) for k, text in enumerate(texts)]
    return docs.union(docs.sparkSession.createDataFrame(rows, docs.schema))


def added(kept):
    return {r.doc_id - 10**6: r for r in kept.where("doc_id >= 1000000").collect()}


def test_order():
    assert [name for name, _ in STAGES] == ["quality classifier", "exact dedup", "n-gram jaccard join", "personal data", "packing"]


def test_quality_stage_drops_junk_and_keeps_rows_whole(spark, docs):
    kept = STAGE["quality classifier"](spark, docs, BASE)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert kept.exceptAll(docs).isEmpty()
    labels = spark.read.parquet(f"{BASE}/labels.parquet")
    share = {r.quality: r.share for r in labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[1] > 0.9 and share[0] < 0.5


def test_copies_and_near_copies_leave_one(spark, docs):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    text, near = " ".join(words), " ".join([*words[:150], "other", *words[151:]])
    rows = with_texts(docs, [text, text.replace(" ", "\n"), near, None, ""])
    exact = STAGE["exact dedup"](spark, rows, BASE)
    assert exact.columns == docs.columns and {0, 2} <= set(added(exact)) and 1 not in added(exact)
    left = STAGE["n-gram jaccard join"](spark, exact, BASE)
    assert left.columns == docs.columns and 0 in added(left) and 2 not in added(left)


def test_personal_data_gives_way_and_all_documents_stay(spark, docs):
    # made up for this test
    rows = with_texts(docs, ["write to jo.doe@example.org or call +1 (555) 010-9999 now", None])
    clean = STAGE["personal data"](spark, rows, BASE)
    assert clean.columns == docs.columns and clean.count() == rows.count()
    text = added(clean)[0].text
    assert "example.org" not in text and "9999" not in text and added(clean)[0].n_chars == len(text)


def test_packing_places_every_token_once(spark, docs):
    pieces = STAGE["packing"](spark, docs, BASE)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
    whole = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert whole.where("n != tokens").isEmpty() and whole.count() == docs.count()
