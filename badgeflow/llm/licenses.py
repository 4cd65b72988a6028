"""Licence notices in texts, by the Dice coefficient over word bigrams.

Each line and each paragraph of a text is compared with known notices, and in the others
each run of words as long as a notice. At a threshold t, a passage that is alike has at
least t / (2 - t) of a notice's bigrams. Most texts hold too few of any notice, so only the
others are looked at closely. Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual short notices by SPDX identifier; several wordings may share one.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]
for _name, _kind, _version in [
    ("GPL-1.0", "General", "1"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]:
    _licence = f"GNU {_kind} Public License"
    _free = f"This program is free software: you can redistribute it and/or modify it under the terms of the {_licence}"
    NOTICES += [
        (f"{_name}-only", f"This work is licensed under the {_licence}, version {_version}."),
        (f"{_name}-only", f"{_free} version {_version} as published by the Free Software Foundation."),
        (f"{_name}-only", f"{_free} as published by the Free Software Foundation, version {_version} of the License."),
        (f"{_name}-or-later", f"This work is licensed under the {_licence}, version {_version} or later."),
        (f"{_name}-or-later", f"{_free} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version."),
    ]
for _version, _area in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
    _changes = "NoDerivatives" if _version == "4.0" else "NoDerivs"
    for _terms, _spoken in [("", ""), ("-SA", "-ShareAlike"), ("-NC", "-NonCommercial"), ("-ND", f"-{_changes}"), ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", f"-NonCommercial-{_changes}")]:
        NOTICES += [
            (f"CC-BY{_terms}-{_version}", f"This work is licensed under a Creative Commons Attribution{_spoken} {_version} {_area} License."),
            (f"CC-BY{_terms}-{_version}", f"Licensed under CC BY{_terms} {_version}."),
        ]

#: Two neighbouring words.
PAIRS = r"(?<![^ ])(?=([^ ]+ [^ ]+))"
#: Words that tell the licences of a family apart; a passage must have the same as the notice.
TELLING = r"(?<![^ ])(lesser|library(?= general)|affero|later|sharealike|noncommercial|noderiv|sa|nc|nd|v?[0-9])(?=atives |s |atives$|s$| |$)"


def normalised(text: Column) -> Column:
    """Lower case; everything but letters, digits and line breaks becomes one space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def bigrams(passage: Column) -> Column:
    """The distinct pairs of neighbouring words of a normalised passage."""
    return F.array_distinct(F.regexp_extract_all(passage, F.lit(PAIRS), F.lit(1)))


def telling(passage: Column) -> Column:
    """The words of a normalised passage that tell similar licences apart."""
    found = F.regexp_extract_all(passage, F.lit(TELLING), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(found, lambda w: F.ltrim(w, F.lit("v")))))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def scan_licences(docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text", notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Per document the notices it holds: ``key``, ``licence``, ``dice``, ``matches``.

    ``matches`` has a struct (dice, licence, passage) for each line or paragraph that is as
    like a notice as ``threshold`` or more, with the notice it is most like (ties: the later
    identifier by code point), then for each such run of words among others; of runs that
    overlap the one most like its notice counts. The words that tell licences of a family
    apart must be the same. ``licence`` and ``dice`` are those of the best match, null
    without one. Null and empty texts have no matches; repeated rows are scanned each.
    """
    spark = docs.sparkSession
    listed = spark.createDataFrame(notices or NOTICES, "licence string, notice string").withColumn("notice", F.trim(normalised(F.col("notice"))))
    rows = listed.select("licence", bigrams(F.col("notice")).alias("grams"), telling(F.col("notice")).alias("telling"), F.size(F.split("notice", " ")).alias("words")).where("size(grams) > 0").collect()
    strings = lambda values: F.array(*map(F.lit, values)).cast("array<string>")
    known = F.array(*(F.struct(F.lit(r["licence"]).alias("licence"), strings(r["grams"]).alias("grams"), strings(r["telling"]).alias("telling"), F.lit(r["words"]).alias("words")) for r in rows))
    every = strings(sorted({g for r in rows for g in r["grams"]}))
    least = threshold / (2 - threshold)
    fewest = least * min(len(r["grams"]) for r in rows) - 1e-9

    def held(grams: Column) -> Column:
        """The notices of which enough bigrams are among these."""
        few = F.filter(known, lambda n: F.lit(False))
        return _with(F.array_intersect(grams, every), lambda own: F.when(F.size(own) >= fewest, F.filter(known, lambda n: F.size(F.array_intersect(own, n["grams"])) >= least * F.size(n["grams"]) - 1e-9)).otherwise(few))

    def dice(grams: Column, n: Column) -> Column:
        return 2.0 * F.size(F.array_intersect(grams, n["grams"])) / (F.size(grams) + F.size(n["grams"]))

    def best(passage: Column, near: Column) -> Column:
        """The notice that a whole passage is most like."""
        own = F.struct(passage.alias("passage"), bigrams(passage).alias("grams"), telling(passage).alias("telling"))
        alike = lambda x: F.transform(F.filter(near, lambda n: n["telling"] == x["telling"]), lambda n: F.struct(dice(x["grams"], n).alias("dice"), n["licence"].alias("licence"), x["passage"].alias("passage")))
        return _with(own, lambda x: F.array_max(alike(x)))

    def runs(passage: Column) -> Column:
        """Runs of words in a passage that are like a notice of their length, none overlapping."""
        pairs = F.regexp_extract_all(passage, F.lit(PAIRS), F.lit(1))

        def like(x: Column, n: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(1), F.size(x["pairs"])), lambda i: F.array_contains(n["grams"], F.element_at(x["pairs"], i)))
            scored = F.transform(starts, lambda i: F.struct(dice(F.array_distinct(F.slice(x["pairs"], i, n["words"] - 1)), n).alias("dice"), n["licence"].alias("licence"), (-i).alias("before"), (i + n["words"]).alias("end")))
            near = F.transform(F.filter(scored, lambda m: m["dice"] >= threshold), lambda m: F.struct(m["dice"].alias("dice"), m["licence"].alias("licence"), m["before"].alias("before"), m["end"].alias("end"), F.array_join(F.slice(x["words"], -m["before"], n["words"]), " ").alias("passage")))
            return F.filter(near, lambda m: telling(m["passage"]) == n["telling"])

        none = F.array().cast("array<struct<dice: double, licence: string, before: int, end: int, passage: string>>")
        apart = lambda kept, m: F.when(F.exists(kept, lambda k: (-k["before"] < m["end"]) & (-m["before"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m)))
        found = lambda x: F.flatten(F.transform(held(F.array_distinct(x["pairs"])), lambda n: like(x, n)))
        kept = _with(F.struct(pairs.alias("pairs"), F.split(passage, " ").alias("words")), lambda x: F.aggregate(F.sort_array(found(x), False), none, apart))
        return F.transform(kept, lambda m: F.struct(m["dice"].alias("dice"), m["licence"].alias("licence"), m["passage"].alias("passage")))

    flat = normalised(F.col(text))
    joined = lambda p: F.trim(F.regexp_replace(p, r"[ \n]+", " "))
    lines = F.transform(F.split(flat, "\n"), lambda x: F.trim(x))
    paragraphs = F.split(flat, r"\n *(?:\n *)+")
    several = F.transform(F.filter(paragraphs, lambda p: F.contains(p, F.lit("\n"))), joined)

    def matches(near: Column) -> Column:
        whole = F.filter(F.transform(F.concat(lines, several), lambda p: best(p, near)), lambda m: m["dice"] >= threshold)

        def others(found: Column) -> Column:
            """What is left of the paragraphs without passages that are notices as a whole."""
            seen = F.transform(found, lambda m: m["passage"])
            left = lambda p: F.array_join(F.transform(F.split(p, "\n"), lambda x: F.when(F.array_contains(seen, F.trim(x)), F.lit("\n")).otherwise(x)), " ")
            kept = F.filter(paragraphs, lambda p: ~F.array_contains(seen, joined(p)))
            return F.transform(F.split(F.array_join(F.transform(kept, left), "\n"), "\n"), joined)

        return _with(whole, lambda found: F.concat(found, F.flatten(F.transform(others(found), runs))))

    none = F.array().cast("array<struct<dice: double, licence: string, passage: string>>")
    found = _with(held(bigrams(joined(flat))), lambda near: F.when(F.size(near) > 0, matches(near)).otherwise(none))
    scanned = docs.select(F.col(key), F.coalesce(found, none).alias("matches"))
    top = F.array_max("matches")
    return scanned.select(key, top["licence"].alias("licence"), top["dice"].alias("dice"), "matches")
