import random
import re

from pyspark.sql import functions as F

from ridepulse.llm.personal_data import base_spans, find_personal_data, learn_spans, luhn, redact_personal_data

# all addresses, numbers and secrets here are made up for the tests
CARD = "4539 1488 0343 6467"


def plain(text):
    """The four patterns applied as they are written down."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_patterns_match_their_definition():
    rng = random.Random(4)
    pieces = ["@", ".", "a", "b-c", "+1", "12", "255", "256", "007", " ", "-", "(0)", "é", CARD, "9", "x@y.zz", "1.2.3.4", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert base_spans(text) == plain(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 100_000, "+1" * 100_000, "a@" * 100_000):
        base_spans(text)


def corpus(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, "no data here"), (3, f"Mail é.x@host.example.com or +1 (555) 010-9999, {CARD}.")]
    for i in range(4, 300):
        secret = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        rows.append((i, [f'so token = "{secret}" stays', "License, version 2.0 of page 14", "since 1999 and 12,5"][i % 3]))
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("own")).repartition(3)


def test_learns_secrets_without_labels(spark):
    docs = corpus(spark)
    model = learn_spans(docs)
    found = {r.doc_id: [tuple(s) for s in r["found"]] for r in find_personal_data(docs, model, output_col="found").collect()}
    assert found[0] == found[1] == found[2] == []
    assert [k for k, *_ in found[3]] == ["email", "phone", "card"]
    for i in range(4, 300):
        assert found[i] == ([("secret", 12, 52)] if i % 3 == 0 else [])
    clean = redact_personal_data(docs, model)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[0] is None and texts[1] == "" and texts[2] == "no data here"
    assert texts[3] == "Mail é[EMAIL] or [PHONE], [CARD]." and texts[6] == 'so token = "[SECRET]" stays'


def test_nothing_to_learn_from(spark):
    for rows in ([], [(1, "words only"), (2, None)]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        model = learn_spans(docs)
        assert model is None
        assert all(not r.spans for r in find_personal_data(docs, model).collect())
