import math
import random
import re
from collections import Counter

from ridepulse.llm import ranked_search
from ridepulse.llm.ranked_search import ranked_documents
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLDED = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(FOLDED))


def expected(docs, queries, top):
    counts = [(i, Counter(words(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    found = []
    for item, text in queries:
        asked = Counter(words(text))
        weight = {w: k * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) for w, k in asked.items()}
        scored = []
        for i, c in counts:
            norm = 25 + 75 * c.total() * n // total
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * norm)) for w in asked if w in c)
            if score > 0:
                scored.append((-score, i))
        found += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def check(spark, docs, queries, top=10):
    found = ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), top
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(docs, queries, top)


def random_docs(n, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{int(rng.paretovariate(0.7)) % 400}" for _ in range(2000)] + ["Éa", "éa", "中文", "x_y", "A1"]
    return [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=int(rng.paretovariate(0.8)) % 500))) for i in range(n)]


def test_random_documents_match_brute_force(spark, monkeypatch):
    docs = random_docs(400, 1)
    docs += [(1000 + i, t) for i, t in docs[:60]] + [(5000, None), (5001, ""), (5002, " - "), (5003, "w1 " * 30_000)]
    queries = [(i, t) for i, t in random_docs(30, 2)] + [(90, None), (91, ""), (92, "nowhere"), (93, "w1 w1 W1 w2")]
    check(spark, docs, queries)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 300)
    check(spark, docs, queries, top=3)


def test_small_blocks_give_the_same_ranks():
    import numpy as np

    rng = np.random.default_rng(3)
    norm = np.sort(rng.integers(25, 60, 300))
    counts = rng.integers(1, 8, 300)
    terms = np.concatenate([np.sort(rng.choice(12, c, replace=False)) for c in counts])
    times = rng.integers(1, 5, len(terms))
    ids = rng.permutation(300)
    index = ranked_search.Strata(norm, counts, terms, times, 12)
    weights = np.array([5, 0, 900, 70])
    asked = np.array([0, 3, 7, 11])
    docs, scores = index.best(asked, weights, ids, 10)
    owner = np.repeat(np.arange(300), counts)
    full = np.zeros(300, np.int64)
    for term, weight in zip(asked, weights):
        at = terms == term
        full[owner[at]] += weight * (10**9 * times[at] // (1000 * times[at] + 8 * norm[owner[at]]))
    best = np.lexsort((ids, -full))[:10]
    assert docs.tolist() == best.tolist() and scores.tolist() == full[best].tolist()


def test_queries_that_share_an_id_and_repeated_rows(spark):
    docs = [(1, "red apple"), (2, "green pear"), (2, "green pear"), (3, "blue")]
    rows = ranked_documents(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(7, "red"), (7, "red"), (7, "pear"), (None, "blue")], "item_id int, text string"),
    ).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in rows) == [(0, 1, 3), (7, 1, 1), (7, 1, 2), (7, 2, 2)]


def test_empty_tables(spark):
    docs, queries = "doc_id long, text string", "item_id string, text string"
    some = spark.createDataFrame([(1, "a")], docs)
    assert ranked_documents(some, spark.createDataFrame([], queries)).count() == 0
    assert ranked_documents(spark.createDataFrame([], docs), spark.createDataFrame([("q", "a")], queries)).count() == 0


def test_stored_documents_match_brute_force(spark):
    tables = [spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("documents", "benchmark")]
    check(spark, *([tuple(r) for r in t.select(t.columns[0], "text").collect()] for t in tables))
