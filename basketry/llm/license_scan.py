"""License notices in texts, by MinHash over overlapping windows.

Texts and templates are sequences of five-word shingles. For each template length, a text
is cut into windows of that length, a quarter of a window apart. A window and a template
are candidates if any of ``BANDS`` MinHash values agree. With the notice inside a window
their similarity is at least 0.6 even when a fifth of the notice differs or is cut off, so
a candidate is missed in at most 0.4 ** 10, or one in 9,500, cases. The share of the
template's shingles that the window's surroundings contain then decides. Where another
template shares much of it, such as another version of the license, at least half of the
shingles that tell the two apart must be there too.

A MinHash value can only agree if the text holds the shingle that gives the template its
value. Texts that hold none of these shingles are set aside before any window is made.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BANDS = 10

_GNU = ("This {work} is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU {name} as published by the Free Software Foundation; either version {version} of the "
        "License, or (at your option) any later version.")
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Standard notices of common licenses.
LICENSE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the Software "
        "without restriction"),
    "GPL-2.0-or-later": _GNU.format(work="program", name="General Public License", version="2"),
    "GPL-3.0-or-later": _GNU.format(work="program", name="General Public License", version="3"),
    "LGPL-2.0-or-later": _GNU.format(work="library", name="Library General Public License", version="2"),
    "LGPL-2.1-or-later": _GNU.format(work="library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0-or-later": _GNU.format(work="program", name="Lesser General Public License", version="3"),
    "AGPL-3.0-or-later": _GNU.format(work="program", name="Affero General Public License", version="3"),
    "GPL-2.0-only": ("under the terms of the GNU General Public License version 2 as published by "
                     "the Free Software Foundation"),
    "MPL-1.1-notice": ("The contents of this file are subject to the Mozilla Public License Version 1.1 "
                       "(the \"License\"); you may not use this file except in compliance with the License."),
    "MPL-2.0-notice": ("This Source Code Form is subject to the terms of the Mozilla Public License, "
                       "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."),
} | {f"CC-{short}-4.0": f"Licensed under CC {short} 4.0" for short in _CREATIVE_COMMONS} | {
    f"CC-{short}-{version[:3]}-notice": f"Creative Commons {name} {version}"
    for short, name in _CREATIVE_COMMONS.items() for version in ("4.0 International", "3.0 Unported")}


def license_texts() -> dict[str, str]:
    """The full texts kept beside this module, as ``<name>-text``."""
    return {f"{file.name.removesuffix('.txt')}-text": file.read_text("utf-8")
            for file in resources.files("basketry.llm").joinpath("licenses").iterdir()
            if file.name.endswith(".txt")}


def _shingles(text: Column) -> Column:
    """Hash of every run of five words; none for null and shorter texts."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    # The words are bound to a variable, so that they are split once and not per shingle.
    hashed = F.transform(F.array(words), lambda word: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(word)), lambda at: at <= F.size(word) - SHINGLE_WORDS),
        lambda at: F.xxhash64(*[F.get(word, at + n) for n in range(SHINGLE_WORDS)])))
    return F.coalesce(F.get(hashed, F.lit(0)), F.array().cast("array<bigint>"))


def _band_minimum(shingles: Column, band: int) -> Column:
    """The shingle that is smallest under the band's order."""
    key = F.xxhash64(F.lit(band))
    return F.array_min(F.transform(shingles, lambda s: s.bitwiseXOR(key))).bitwiseXOR(key)


def find_licenses(documents: DataFrame, notices: dict[str, str] | None = None,
                  containment: float = 0.8, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Notices in each text: (id, ``license``, ``first_word``, ``containment``).

    One row per text and notice, with the best match and the word (counted from 0) where its
    window begins. ``notices`` maps names to texts of at least five words, and is meant to be a
    list kept by hand. Null and short texts match nothing; repeated rows are reported once.
    """
    spark = documents.sparkSession
    known = (spark.createDataFrame(list((notices or LICENSE_NOTICES | license_texts()).items()),
                                   "license string, notice string")
             .withColumn("all", _shingles(F.col("notice"))).filter(F.size("all") > 0)
             .select("license", F.array_distinct("all").alias("wanted"), F.size("all").alias("length"),
                     F.array(*[_band_minimum(F.col("all"), band) for band in range(BANDS)])
                     .alias("minima")).collect())
    held = {row["license"]: set(row["wanted"]) for row in known}
    # Per template, what each similar one lacks.
    apart = {name: [list(own - other) for other in held.values()
                    if own - other and 2 * len(own & other) >= len(own)] for name, own in held.items()}
    templates = spark.createDataFrame(
        [(*row, apart[row["license"]]) for row in known],
        "license string, wanted array<bigint>, length int, minima array<bigint>, apart array<array<bigint>>"
    ).select("license", "wanted", "length", "apart", F.posexplode("minima").alias("band", "minimum"))
    lengths: dict[int, set[int]] = {}
    for row in known:
        for minimum in row["minima"]:
            lengths.setdefault(minimum, set()).add(row["length"])
    telling = F.lit(sorted(lengths)).cast("array<bigint>")
    lengths_of = F.create_map(*[part for minimum, found in sorted(lengths.items()) for part in (
        F.lit(minimum).cast("bigint"), F.array(*map(F.lit, sorted(found))))]) if lengths else F.lit(None).cast(
        "map<bigint, array<int>>")
    # Exploding none or one array of shingles keeps a text out without hashing it twice.
    hinted = documents.select(F.col(id_column).alias("id"), F.explode(F.filter(
        F.array(_shingles(F.col(text_column))), lambda found: F.arrays_overlap(found, telling)))
        .alias("shingles"))
    hinted = hinted.withColumn("present", F.array_intersect("shingles", telling))
    hits = F.filter(F.sequence(F.lit(0), F.size("shingles") - 1),
                    lambda at: F.array_contains("present", F.get("shingles", at)))

    def around_hit(hit: Column, length: Column) -> Column:
        """Windows of one length that hold a telling shingle, as length * 2^32 + start."""
        stride = F.greatest(F.floor(length / 4), F.lit(1))
        first = F.greatest(F.ceil((hit - length + 1) / stride), F.lit(0))
        reaching = F.filter(F.sequence(first, F.floor(hit / stride)),
                            lambda n: n * stride + length > hit)
        return F.transform(reaching, lambda n: F.shiftleft(length.cast("bigint"), 32) + n * stride)

    codes = F.array_distinct(F.flatten(F.transform(hits, lambda hit: F.flatten(F.transform(
        F.element_at(lengths_of, F.get("shingles", hit)), lambda length: around_hit(hit, length))))))
    places = F.transform(codes, lambda code: F.struct(
        F.shiftright(code, 32).cast("int").alias("length"),
        code.bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("start")))
    inside = F.transform(places, lambda place: F.struct(
        place["length"].alias("length"), place["start"].alias("start"),
        F.slice("shingles", place["start"] + 1, place["length"]).alias("inside"),
        F.slice("shingles", F.greatest(place["start"] - place["length"], F.lit(0)) + 1,
                3 * place["length"]).alias("around")))
    windows = hinted.select("id", F.explode(inside).alias("window")).select("id", "window.*")
    banded = windows.select("id", "length", "start", "around", F.posexplode(F.array(*[
        _band_minimum(F.col("inside"), band) for band in range(BANDS)])).alias("band", "minimum"))
    share = F.size(F.array_intersect("wanted", "around")) / F.size("wanted")
    return (banded.join(F.broadcast(templates), ["length", "band", "minimum"])
            .withColumn("containment", share).filter(F.col("containment") >= containment)
            .filter(F.forall("apart", lambda own: 2 * F.size(F.array_intersect(own, F.col("around")))
                             >= F.size(own)))
            .groupBy("id", "license").agg(
                F.max(F.struct("containment", (-F.col("start")).alias("back"))).alias("best"))
            .select(F.col("id").alias(id_column), "license", (-F.col("best.back")).alias("first_word"),
                    "best.containment"))
