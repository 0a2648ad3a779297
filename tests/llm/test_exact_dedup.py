import hashlib
import re

import duckdb
from pyspark.sql import functions as F

from ridepulse.llm import queries
from ridepulse.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ROWS = [
    (5, "a  b\tc"), (3, "a b c"), (9, "a b c"), (4, None), (2, ""), (8, " "), (7, "é x"), (6, "é x"),
    (10, "word " * 30_000), (11, "word\n" * 30_000), (12, "A b c"),
]


def expected(rows):
    body = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    out = {}
    for i, t in body.items():
        same = [j for j, u in body.items() if u == t]
        out[i] = (min(same), len(same), i == min(same), hashlib.sha256(t.encode()).hexdigest())
    return out


def test_matches_brute_force_with_clashing_columns(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("digest", F.lit(1)).withColumn("body", F.lit("x"))
    assert {r[0]: tuple(r)[1:] for r in exact_duplicates(docs).collect()} == expected(ROWS)


def test_colliding_digests_stay_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    weak = exact_duplicates(docs, digest=lambda body: F.length(body) % 2)
    assert {r[0]: tuple(r)[1:] for r in weak.collect()} == expected(ROWS)


def test_dropping_keeps_columns_and_one_of_repeated_rows(spark):
    docs = spark.createDataFrame([*ROWS, ROWS[1], (None, "no id"), (None, "a b c")], "doc_id long, text string")
    docs = docs.withColumn("keep_id", F.lit("own"))
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(0, "no id"), (2, ""), (3, "a b c"), (6, "é x"), (7, "é x"), (8, " "), (10, "word " * 30_000), (12, "A b c")]
    )


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_stored_documents_match_sql(spark):
    base = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    assert_same_rows(queries.exact_duplicates(spark, base), con.execute(queries.EXACT_DUPLICATES_SQL).df())
