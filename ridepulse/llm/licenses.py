"""License notices inside documents, found with DataFrame functions only.

1. Texts are cut into words of letters and digits, and these into shingles of five.
   Documents without any shingle of any notice end here: no window of theirs could have a
   smallest hash in common with a notice.
2. For each notice length, windows half as long again slide over the document by half a
   length, so one window holds any occurrence whole.  The least similarity of such a window
   and the notice follows from the share asked for (0.47 for 80%).  Each hash function gives
   both the same smallest hash with that probability; there are so many that all fail for 1 in
   5,000 at most.
3. Where a band agrees, the share of the notice's shingles inside the window decides.
4. Notices of related licenses differ in a word or two, so several may match the same words.
   Those words count for the license with the highest share.

The notices are broadcast: their number is that of known licenses.  Null, empty and short
texts have no match; a document gives one row per license that it names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 5
MISSED = 1 / 5000  # of the occurrences that have just the share asked for

# opening words and short notices of common licenses, as their owners publish them
NOTICES = {
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3, or (at your option) any later version",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "GPL-1.0": [
        "licensed under the GNU General Public License, version 1",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 1 of the License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 1, or (at your option) any later version",
    ],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2, or (at your option) any later version",
    ],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3, or (at your option) any later version",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "LGPL-2.0": [
        "licensed under the GNU Library General Public License, version 2",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation, either version 2 of the License",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation, either version 2, or (at your option) any later version",
    ],
    "LGPL-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1, or (at your option) any later version",
    ],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3, or (at your option) any later version",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}


def notices(spark: SparkSession) -> DataFrame:
    """The known notices: ``license`` and ``text``."""
    return spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts], "license string, text string")


def with_shingles(rows: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """The columns with the text replaced by the hashes of its runs of five words, in order."""
    kept = [c for c in rows.columns if c != text_col]
    # the words are a column of their own: inside the function below they would be cut out anew for each run
    words = F.split(F.lower(F.concat(F.coalesce(F.col(text_col), F.lit("")), F.lit(" "))), "[^a-z0-9]+")
    split = rows.select(*kept, F.filter(words, lambda w: w != "").alias("__words"))
    starts = F.slice("__words", 1, F.greatest(F.size("__words") - (SHINGLE - 1), F.lit(0)))
    run = F.transform(starts, lambda _, i: F.xxhash64(*(F.get("__words", i + k) for k in range(SHINGLE))))
    return split.select(*kept, run.alias(output_col))


def hash_functions(percent: int) -> int:
    """How many it takes to find notices of which a window half as long again holds ``percent``."""
    similarity = percent / (250 - percent)
    return math.ceil(math.log(MISSED) / math.log(1 - similarity))


def _bands(hashes: Column, number: int) -> Column:
    """The smallest hash under each of the hash functions."""

    def smallest(seed: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(seed))))

    return F.array(*map(smallest, range(number)))


def scan_licenses(
    docs: DataFrame, templates: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and license found: ``doc_id``, ``license``, ``containment`` and ``word``.

    ``templates`` has ``license`` and ``text``; ``containment`` is the best share of a
    notice's shingles, ``word`` the place where its window begins.
    """
    number = hash_functions(percent)
    known = with_shingles(templates.select("license", "text"), "text", "notice").where("size(notice) > 0")
    known = known.withColumn("length", F.size("notice"))
    told = known.agg(
        F.array_distinct(F.flatten(F.collect_list("notice"))).alias("any_notice"), F.sort_array(F.collect_set("length")).alias("lengths")
    )
    rows = with_shingles(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", "own")
    near = rows.join(F.broadcast(told), F.arrays_overlap("own", "any_notice"))
    near = near.select("doc_id", "own", "lengths", F.array_intersect("own", "any_notice").alias("shared"))
    places = F.filter(F.sequence(F.lit(0), F.size("own") - 1), lambda i: F.array_contains("shared", F.get("own", i)))
    sized = near.select("doc_id", "own", places.alias("places"), F.explode("lengths").alias("length"))

    # the windows that may hold an occurrence around those places, for each length of notice
    sized = sized.withColumn("step", F.greatest(F.expr("length div 2"), F.lit(1)))
    around = F.flatten(F.transform("places", lambda p: F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: p - p % F.col("step") - k * F.col("step"))))
    starts = F.array_distinct(F.filter(around, lambda start: start >= 0))
    cut = F.transform(starts, lambda start: F.struct(start.alias("word"), F.slice("own", start + 1, F.col("length") + F.col("step")).alias("window")))
    windows = (
        sized.select("doc_id", "length", F.explode(cut).alias("cut"))
        .select("doc_id", "length", "cut.*")
        .select("doc_id", "length", "word", "window", F.posexplode(_bands(F.col("window"), number)).alias("band", "low"))
    )
    bands = known.select("license", "notice", "length", F.posexplode(_bands(F.col("notice"), number)).alias("band", "low"))
    share = F.size(F.array_intersect("notice", "window")) / F.size(F.array_distinct("notice"))
    told_at = F.filter(F.sequence(F.lit(0), F.size("window") - 1), lambda i: F.array_contains("notice", F.get("window", i)))
    matches = (
        windows.join(F.broadcast(bands), ["length", "band", "low"])
        .withColumn("containment", share)
        .where(F.col("containment") * 100 >= percent)
        .select("doc_id", "license", "containment", "word", F.transform(told_at, lambda i: F.col("word") + i).alias("told_at"))
        .distinct()
    )
    # a match stays if no other one has a higher share at most of its words
    best = F.max("containment").over(Window.partitionBy("doc_id", "at"))
    return (
        matches.select("doc_id", "license", "containment", "word", F.explode("told_at").alias("at"))
        .withColumn("own", (F.col("containment") == best).cast("int"))
        .groupBy("doc_id", "license", "containment", "word")
        .agg(F.avg("own").alias("own"))
        .where("own >= 0.5")
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"), F.min_by("word", F.struct(-F.col("containment"), "word")).alias("word"))
    )
