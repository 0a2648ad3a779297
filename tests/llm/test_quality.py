import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridepulse.llm.additive_model import fit
from ridepulse.llm.quality import FEATURES, fit_quality, held_out, text_features, with_quality
from tests.conftest import data_dir


def test_learns_single_and_joint_effects():
    rng = np.random.default_rng(0)
    x = rng.random((6000, 4))
    y = (((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)) | (x[:, 2] > 0.9)).astype(float)
    model = fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95
    assert (0, 1) in model.pairs


@pytest.mark.parametrize("labels", [[], [1, 1, 1]])
def test_one_label_gives_one_score(labels):
    scores = fit(np.zeros((len(labels), 3)), np.array(labels, float)).score(np.zeros((2, 3)))
    assert len(set(scores)) == 1 and 0 < scores[0] < 1


def test_features_of_odd_texts():
    texts = ["Ab c1\nAb c1\n", None, "", " \n\t", "é" * 9, "| | |"]
    rows = [dict(zip(FEATURES, r)) for r in text_features(pa.array(texts))]
    assert rows[0]["upper"] == 2 / 12 and rows[0]["distinct_words"] == 0.5 and rows[0]["distinct_lines"] == 0.5
    assert rows[0]["digit"] == 2 / 12 and rows[0]["word_length"] == 2
    assert set(rows[1].values()) == set(rows[2].values()) == {0}
    assert rows[3]["space"] == 1 and rows[4]["beyond_ascii"] == 1 and rows[5]["bare_symbols"] == 1


def test_accuracy_on_documents_never_learned_from(spark):
    docs = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet").withColumn("label", F.lit("own"))
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = with_quality(docs, model).join(labels, "doc_id").where(held_out(F.col("doc_id")))
    rows = scored.select("quality", "score").toPandas()
    good, bad = rows[rows.quality == 1].score, rows[rows.quality == 0].score
    assert (good >= 0.3).mean() > 0.99
    assert (bad < 0.3).mean() > 0.9


def test_missing_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert [r.score for r in with_quality(docs, fit_quality(docs, none)).collect()] == [0.5] * 3
    assert with_quality(docs.limit(0), fit_quality(docs.limit(0), none)).count() == 0
