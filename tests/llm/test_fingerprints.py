import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ridepulse.llm.fingerprints import fingerprints, likeness, parse, sketches, with_next


def made_up(rng, n):
    return "".join(rng.choice("abcdefghij klmnop éß中🙂") for _ in range(n))


def test_equal_passages_have_equal_phrases_at_any_offset():
    rng = random.Random(1)
    passage = made_up(rng, 400)
    for _ in range(30):
        a, b = made_up(rng, rng.randint(0, 90)) + passage, made_up(rng, rng.randint(0, 90)) + passage + made_up(rng, 50)
        symbols = np.array([ord(c) for c in a + b], np.uint64)
        names, bounds = parse(*parse(symbols, np.array([0, len(a), len(a + b)])))
        shared = np.intersect1d(names[: bounds[1]], names[bounds[1] :])
        assert len(shared) > 0.7 * 400 / (len(a) / bounds[1])


def test_a_text_parses_alike_in_any_company():
    rng = random.Random(2)
    texts = ["", "a", "aaaa", "ab" * 500, "x" * 100_000, *(made_up(rng, rng.randint(1, 300)) for _ in range(200))]
    together = sketches(texts)
    for text, sketch in zip(texts, together):
        assert np.array_equal(sketches([text])[0], sketch)
        assert likeness(sketch, sketch) == 1
    assert likeness(together[0], together[1]) == 0


def test_matches_brute_force_order(spark):
    rng = random.Random(3)
    ids = rng.sample(range(-5000, 5000), 300)
    rows = [(i, rng.choice([None, "", made_up(rng, 3), made_up(rng, 400)])) for i in ids]
    docs = spark.createDataFrame([*rows, (None, "no id")], "doc_id long, text string").withColumn("group", F.lit("own"))
    found = {r.doc_id: r for r in fingerprints(docs.repartition(5)).collect()}
    ordered = sorted(rows, reverse=True)
    assert len(found) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        edited = with_next(text or "", after or "")
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text or ""), hashlib.sha256(edited.encode()).hexdigest())
        a, e, b = sketches([text or "", edited, after or ""])
        assert (found[i].near_edited, found[i].near_next) == (likeness(a, e), likeness(a, b))
    long = [r for r in found.values() if r.n_chars == 400]
    assert np.mean([r.near_edited for r in long]) > 0.25 and np.mean([r.near_next for r in long]) < 0.05


def test_ids_that_floating_point_numbers_cannot_tell_apart(spark):
    ids = [2**63 - 1 - k for k in range(40)] + [-(2**63) + k for k in range(40)] + [2**53 + k for k in range(40)]
    texts = {i: f"text {k} of {i}" for k, i in enumerate(ids)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = {r.doc_id: r.edited_sha256 for r in fingerprints(docs.repartition(3)).collect()}
    ordered = sorted(ids, reverse=True)
    for i, after in zip(ordered, ordered[1:] + ordered[:1]):
        assert found.pop(i) == hashlib.sha256(with_next(texts[i], texts[after]).encode()).hexdigest()
    assert not found


def test_one_row_and_none(spark):
    one = fingerprints(spark.createDataFrame([(7, "alone")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.near_next) for r in one] == [(7, 1.0)]
    assert fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
