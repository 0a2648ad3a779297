import random

from pyspark.sql import functions as F

from ridepulse.llm.licenses import NOTICES, hash_functions, notices, scan_licenses


def test_finds_every_notice_in_any_place(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["the", "License,", "under", "code", "x1", "or"]) for _ in range(n))
    rows, expected = [(0, None), (1, ""), (2, "Licensed under the"), (3, filler(20_000))], set()
    for name, texts in NOTICES.items():
        for text in texts:
            for lead in (0, 1, 7, 40, 333):
                expected.add((len(rows), name))
                rows.append((len(rows), f"{filler(lead)}\n/* {text.upper() if lead == 7 else text} */ {filler(rng.randint(0, 60))}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("license", F.lit("own")).repartition(3)
    found = scan_licenses(docs, notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == expected
    assert len(found) == len(expected)
    assert all(r.containment >= 0.8 for r in found)


def test_related_licenses_are_told_apart_in_one_place_only(spark):
    header = "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    gpl2, gpl3 = header.format("This program", ";", "", ";", 2), header.format("This program", ":", "", ",", 3)
    agpl, lgpl = header.format("Mapper", ":", "Affero ", ",", 3), header.format("This library", ";", "Lesser ", ";", 2.1)
    texts = {
        gpl2: {"GPL-2.0"},
        gpl3: {"GPL-3.0"},
        agpl: {"AGPL-3.0"},
        lgpl: {"LGPL-2.1"},
        "licensed under the GNU General Public License, version 2": {"GPL-2.0"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": {"CC0-1.0"},
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": {"EPL-2.0"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": {"ISC"},
        "This is free and unencumbered software released into the public domain.": {"Unlicense"},
        f"{gpl3} {agpl} Released under the MIT License": {"GPL-3.0", "AGPL-3.0", "MIT"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = scan_licenses(docs, notices(spark)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, names in enumerate(texts.values()) for name in names}


def test_no_documents_or_no_notices(spark):
    docs = spark.createDataFrame([(1, "Released under the MIT License")] * 2, "doc_id long, text string")
    assert [tuple(r)[:3] for r in scan_licenses(docs, notices(spark)).collect()] == [(1, "MIT", 1.0)]
    assert scan_licenses(docs.limit(0), notices(spark)).count() == 0
    assert scan_licenses(docs, notices(spark).limit(0)).count() == 0


def test_more_hash_functions_for_a_lower_share():
    for percent in (50, 80, 100):
        missed = (1 - percent / (250 - percent)) ** hash_functions(percent)
        assert missed <= 1 / 5000 < missed ** 0.8
