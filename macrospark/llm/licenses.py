"""License notices in texts, retrieved by MinHash bands over overlapping windows.

A notice and a window of its length that holds it share most of their word
shingles. Windows overlap so far that one of them always lies close to the
notice; with BANDS bands of ROWS hashes, a pair whose sets are half alike still
meets with a probability of 97 %, at three quarters with over 99.99 %. The share
of the notice's shingles that the text holds there then decides. Licenses with
similar notices compete for a place: the one with most shingles there has it.
Everything runs as built-in Spark expressions.

Words are runs of letters and digits in lower case, so comment marks, line
breaks and punctuation do not matter. Null, empty and short texts match nothing.
Repeated rows are separate documents.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
BANDS, ROWS = 12, 2
SEPARATOR = r"[^\p{L}\p{N}]+"

# Common notices: name and wording.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
            "distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy "
                   "of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of "
                "the GNU General Public License as published by the Free Software Foundation; either version "
                "2 of the License, or (at your option) any later version"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of "
                "the GNU General Public License as published by the Free Software Foundation, either version "
                "3 of the License, or (at your option) any later version"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of "
                 "the GNU Affero General Public License as published by the Free Software Foundation, either "
                 "version 3 of the License, or (at your option) any later version"),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of "
                 "the GNU Library General Public License as published by the Free Software Foundation; either"
                 " version 2 of the License, or (at your option) any later version"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of "
                 "the GNU Lesser General Public License as published by the Free Software Foundation; either "
                 "version 2.1 of the License, or (at your option) any later version"),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of "
                 "the GNU Lesser General Public License as published by the Free Software Foundation, either "
                 "version 3 of the License, or (at your option) any later version"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "The licenses for most software are designed to take away your freedom to share and change "
                "it. By contrast, the GNU General Public License is intended to guarantee your freedom to "
                "share and change free software"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft license for software and other kinds of "
                "works."),
    ("AGPL-3.0", "The GNU Affero General Public License is a free, copyleft license for software and other "
                 "kinds of works"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions"
                 " of version 3 of the GNU General Public License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without"
            " fee is hereby granted, provided that the above copyright notice and this permission notice "
            "appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to "
                  "copy, modify, publish, use, compile, sell, or distribute this software"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial "
             "applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License v1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International"
                     " License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
                     "International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike "
                        "4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons "
                        "Attribution-NonCommercial-NoDerivatives 4.0 International License."),
)


def shingles(text: Column) -> Column:
    """Hashes of all runs of WIDTH words, in order."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), SEPARATOR, " ")), " ")

    def of(w: Column) -> Column:
        return F.when(F.size(w) >= WIDTH, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (WIDTH - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, F.lit(WIDTH)))))
    # As an element of an array, the words are split once and not for every run.
    return F.coalesce(F.transform(F.array(words), of)[0], F.array().cast("array<long>"))


def telling_words(notices, least: float) -> list[str]:
    """Long words of which every text that holds ``least`` of a notice's
    shingles has at least one: so many shingles contain one of them that the
    others alone fall short."""
    chosen: list[str] = []
    for _, wording in notices:
        words = re.findall(r"[^\W_]+", wording.lower())
        runs = [words[i:i + WIDTH] for i in range(len(words) - WIDTH + 1)]
        without = [run for run in runs if not any(c in w for c in chosen for w in run)]
        while len(without) >= least * len(runs):
            counts = Counter(w for run in without for w in set(run))
            chosen.append(max(counts, key=lambda w: (min(len(w), 7), counts[w], w)))
            without = [run for run in without if chosen[-1] not in run]
    return chosen


def bands(shingle_set: Column) -> Column:
    """The keys of a set's MinHash bands."""
    def smallest(k: int) -> Column:
        return F.array_min(F.transform(shingle_set, lambda h: F.xxhash64(h, F.lit(k))))
    return F.array(*[F.xxhash64(F.lit(b), *[smallest(b * ROWS + r) for r in range(ROWS)])
                     for b in range(BANDS)])


def find_licenses(docs: DataFrame, notices=NOTICES, least: float = 0.8,
                  text: str = "text") -> DataFrame:
    """Which documents hold which licenses: doc_id, license, containment
    (``least`` or more of a notice's shingles) and first_word, where the best
    match begins.

    ``notices`` are pairs of name and wording with WIDTH words or more. The
    list is a parameter, written out by the caller, so it is small enough to go
    to every task.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
    table = table.select("notice", "license", shingles(F.col("text")).alias("wanted"))
    wanted = {r.notice: r.wanted for r in table.collect()}
    if not all(wanted.values()):
        raise ValueError(f"notices need {WIDTH} words or more")
    known = F.array(*[F.lit(h) for h in sorted({h for hashes in wanted.values() for h in hashes})])
    sizes = defaultdict(list)
    for notice, hashes in wanted.items():
        sizes[len(hashes)].append(notice)

    # Windows without a shingle of any notice cannot match; few texts have one.
    whole = F.col(text).cast("string")
    telling = [F.lower(whole).contains(w) for w in telling_words(notices, least)]
    likely = docs.where(reduce(or_, telling))
    held = likely.select("doc_id", shingles(whole).alias("held"))
    held = held.where(F.arrays_overlap("held", known)).withColumn("row", F.monotonically_increasing_id())
    hits = F.filter(F.transform("held", lambda h, i: F.when(F.array_contains(known, h), i)),
                    lambda i: i.isNotNull())

    def windows(size: int) -> Column:
        """Starts of the windows of ``size`` shingles around each hit."""
        step = max(1, size // 4)
        around = F.flatten(F.transform(hits, lambda i: F.sequence(
            F.greatest(F.floor((i - size) / step).cast("int"), F.lit(0)), F.floor(i / step).cast("int"))))
        return F.transform(F.array_distinct(around), lambda k: F.struct(
            (k * step).alias("start"), F.lit(size).alias("size")))

    placed = held.select("doc_id", "row", "held", F.explode(
        F.concat(*[windows(n) for n in sorted(sizes)])).alias("window"))
    start, size = F.col("window.start"), F.col("window.size")
    banded = placed.select(
        "doc_id", "row", "window", F.slice("held", F.greatest(start - size + 1, F.lit(1)), 3 * size).alias("near"),
        F.explode(bands(F.slice("held", start + 1, size))).alias("band"))
    index = table.select("notice", "license", "wanted", F.size("wanted").alias("length"),
                         F.explode(bands(F.col("wanted"))).alias("band"))
    met = banded.join(F.broadcast(index), (banded.band == index.band) & (size == F.col("length")))
    share = F.size(F.array_intersect("wanted", "near")) / F.size(F.array_distinct("wanted"))
    begin = F.greatest(start - size, F.lit(0)) + F.array_position(
        F.transform("near", lambda h: F.array_contains("wanted", h)), F.lit(True)) - 1
    found = met.where(share >= least).select(
        "row", "doc_id", F.struct("license", share.alias("containment"), begin.alias("begin"), "length").alias("one"))
    places = found.groupBy("row", "doc_id").agg(F.collect_set("one").alias("every"))

    def stands(x: Column) -> Column:
        """Whether no other license has more shingles at the place of a match."""
        return ~F.exists("every", lambda y: (y.license != x.license)
                         & (y.begin < x.begin + x.length) & (x.begin < y.begin + y.length)
                         & (y.containment * y.length > x.containment * x.length))
    places = places.select("row", "doc_id", F.explode(F.filter("every", stands)).alias("one"))
    best = F.max(F.struct("one.containment", (-F.col("one.begin")).alias("back")))
    return (places.groupBy("row", "doc_id", F.col("one.license").alias("license")).agg(best.alias("best"))
            .select("doc_id", "license", "best.containment", (-F.col("best.back")).alias("first_word")))
