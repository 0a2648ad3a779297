import random
import re

import numpy as np
from pyspark.sql import functions as F

from ridepulse.llm import ngram_join
from ridepulse.llm.flat import mix
from ridepulse.llm.ngram_join import drop_similar_documents, linked_labels, part_keys, similar_documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def expected(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    low = {i: i for i in sets}

    def find(i):
        while low[i] != i:
            i = low[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and 100 * len(a & b) >= percent * len(a | b):
                a_, b_ = sorted((find(i), find(j)))
                low[b_] = a_
    return {i: (len(s), find(i)) for i, s in sets.items()}


def corpus(seed, n):
    """Made-up texts: random words, edited copies, a common passage, odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeiouklmnÉß") for _ in range(rng.randint(1, 5)))
    common = [word() for _ in range(25)]
    texts = [None, "", " \t\n", "one", "One", "one two", "x" * 100_000, "long " * 20_000, "Long\n" * 20_000]
    while len(texts) < n:
        words = [word() for _ in range(rng.choice([3, 9, 14, 40, 120, 300]))]
        if rng.random() < 0.3:
            words[1:1] = common
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 6])):
            for _ in range(rng.randint(0, 1 + len(words) // 40)):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words).upper() if rng.random() < 0.1 else " ".join(words))
    ids = rng.sample(range(10 * n), len(texts))
    return list(zip(ids, texts))


def test_finds_every_component(spark):
    for size, percent in ((3, 90), (5, 80)):
        rows = corpus(size, 300)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        docs = docs.withColumn("keys", F.lit(1)).withColumn("component", F.lit("own"))
        found = {r[0]: tuple(r)[1:] for r in similar_documents(docs, size, percent).collect()}
        assert found == expected(rows, size, percent)
        kept = drop_similar_documents(docs, size, percent)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == {i for i, (_, low) in found.items() if i == low}


def test_groups_dealt_into_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr("ridepulse.llm.ngram_join.BLOCK_SHINGLES", 200)
    monkeypatch.setattr("ridepulse.llm.ngram_join.UNION_DOCUMENTS", 3)
    rows = corpus(9, 200)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in similar_documents(docs, 3, 90).collect()} == expected(rows, 3, 90)


def test_short_quotes_do_not_chain_documents_into_a_group(spark, monkeypatch):
    rng = random.Random(4)
    texts = [[f"w{rng.randrange(10**9)}" for _ in range(200)] for _ in range(40)]
    for one, other in zip(texts, texts[1:]):
        other[:8] = one[-8:]
    texts.append([*texts[7][:100], "changed", *texts[7][101:]])
    found, components = [], ngram_join.components
    monkeypatch.setattr(ngram_join, "components", lambda links: found.append(components(links)) or found[-1])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    joined = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in joined} == {**{i: i for i in range(40)}, 40: 7}
    assert {r.node for r in found[0].collect()} == {7, 40}


def test_linked_sets_share_a_part():
    rng = np.random.default_rng(1)
    for n in [*range(1, 60), 200, 1000]:
        for percent in (80, 90):
            a = np.unique(mix(rng.integers(0, 1 << 60, n)))
            differ = (100 - percent) * len(a) // percent
            for drop in {0, differ // 2, differ}:
                # the larger set has what the smaller one has, and more; or both have some of their own
                b = np.unique(np.concatenate([a[drop // 2 :], mix(rng.integers(0, 1 << 60, differ - drop))]))
                both = len(np.intersect1d(a, b))
                if 100 * both >= percent * (len(a) + len(b) - both) and not np.array_equal(a, b):
                    assert np.isin(part_keys(a, percent), part_keys(b, percent)).any()


def test_labels_of_unrelated_sets_differ():
    tokens = np.arange(30, dtype=np.uint64)
    assert list(linked_labels(tokens, np.array([0, 10, 20, 30]), 90)) == [0, 1, 2]


def test_empty_table_and_missing_ids(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "only here")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(found, key=str) == sorted([(4, 2, 4), (4, 2, 4), (None, 2, 4), (None, 1, None)], key=str)


def test_counters_keep_their_size_on_the_way():
    size = (1 << ngram_join.COUNTER_BITS) // ngram_join.COUNTER_PARTS
    for used in (0, 1, 40, size // 5, size):
        counts = np.zeros(size)
        counts[np.random.default_rng(used).permutation(size)[:used]] = 7
        written = ngram_join._to_scale(counts)
        assert len(written) <= min(5 * used, size) and np.array_equal(np.round(ngram_join._from_scale(written)), counts)
