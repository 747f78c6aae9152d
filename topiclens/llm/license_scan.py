"""Finding license notices in texts with MinHash bands over overlapping windows.

Texts and templates are cut into overlapping windows of a few words.  Windows
that agree in a band name a candidate, and the share of the template's shingles
that the whole text holds decides, if the shingles around version numbers and
other telling words are all among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topiclens.llm.tables import broadcast_if_few
from topiclens.session import checkpoint_root

#: Words per shingle.
WIDTH = 5
#: Words per window.  Windows of a text start every ``STEP`` words, so each shingle lies in one of them.
WINDOW, STEP = 8, 4
#: MinHashes of a window, each a band of its own.  A notice of one shingle shares a band with the window
#: around it with a probability of at least 1 - (3/4) ** 20, or 99.7%.
BANDS = 20

#: Words that tell licenses and versions apart: numbers and a few names.  Every shingle around them must match.
TELLING = r"\d|^(gnu|later)$"


#: How works come under a license.
_HOW = ("licensed", "distributed", "released", "available", "provided", "published")


def _gnu_notices() -> dict[str, list[str]]:
    """Notices of each version of the GNU licenses, alone or with later ones."""
    notices = {}
    for short, name, versions in [("GPL", "General", "1 2 3"), ("LGPL", "Library General", "2"),
                                  ("LGPL", "Lesser General", "2.1 3"), ("AGPL", "Affero General", "3")]:
        for version in versions.split():
            full = f"GNU {name} Public License"
            published = f"under the terms of the {full} as published by the Free Software Foundation"
            plain = [f"{start} the {full}{mark}{version}" for start in ("licensed under", "under the terms of")
                     for mark in (", version ", " v")]
            spdx = f"{short}-{version if '.' in version else version + '.0'}"
            brief = f"{short}v{version}"
            notices[f"{spdx}-only"] = [*plain, f"under the terms of the {brief}", *[f"{how} under the {brief} license" for how in _HOW],
                                        f"{published}, version {version} of the License"]
            notices[f"{spdx}-or-later"] = [
                *[f"{text}{dot} or {later}" for text in plain for dot in ("", ".0")[:1 + ("." not in version)]
                  for later in ("later", "any later version", "(at your option) any later version")],
                *[f"{start} {brief} or {later}" for start in ("software under", "under the", *[f"{how} under" for how in _HOW])
                  for later in ("later", "any later version")],
                f"{published}, either version {version} of the License, or (at your option) any later version",
                f"{published}; either version {version}, or (at your option) any later version"]
    return notices


def _creative_commons_notices() -> dict[str, list[str]]:
    """Notices of each version of the Creative Commons licenses, by name and by abbreviation."""
    kinds = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
             "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
    versions = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic", "1.0": "Generic"}
    return {f"CC-{kind}-{version}": [f"Creative Commons {name} {version} {scope} License", f"Licensed under CC {kind} {version}"]
            for kind, name in kinds.items() for version, scope in versions.items()}


#: Notices by SPDX identifier, as they stand in files and on pages.
NOTICES = {
    "MIT": [
        "under the terms of the MIT License",
        *[f"{how} under the MIT License" for how in _HOW],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "ISC": [*[f"{how} under the ISC License" for how in _HOW],
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "LicenseRef-BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "BSD-2-Clause": ["under the BSD 2-Clause License",
                     "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE"],
    "BSD-3-Clause": ["under the BSD 3-Clause License",
                     "to endorse or promote products derived from this software without specific prior written permission"],
    "MPL-1.1": ["subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["under the Mozilla Public License 2.0", "under the Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-1.0": ["under the terms of the Eclipse Public License v1.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    **_gnu_notices(),
    **_creative_commons_notices(),
}


def _said_by(license: str) -> list[str]:
    """The licenses whose notices hold one of ``license`` and say more."""
    if license == "LicenseRef-BSD":
        return ["BSD-2-Clause", "BSD-3-Clause"]
    return [license.replace("-only", "-or-later")] if license.endswith("-only") else []


def notice_templates(spark: SparkSession) -> DataFrame:
    """``(license, text, unless)`` of the built-in ``NOTICES`` and their SPDX lines; ``unless`` lists licenses whose notices hold this one."""
    lines = {name: [f"SPDX-License-Identifier: {name}"] for name in NOTICES if not name.startswith("LicenseRef")}
    return spark.createDataFrame([(k, text, _said_by(k)) for notices in (NOTICES, lines) for k, texts in notices.items() for text in texts],
                                 "license string, text string, unless array<string>")


def license_words(text: str = "text") -> Column:
    """Lower-case words; the label of an SPDX line is spelt out, so that the line is long enough for a shingle."""
    spelt = F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("spdx-license-identifier"),
                      F.lit("spdx license identifier of this file"))
    return F.regexp_extract_all(spelt, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingle_hashes(words: Column) -> Column:
    """The hash of every shingle of a word array, in order.

    The array is handed to the inner function as a value: were it named there,
    the optimizer could move the expression that makes it into the loop.
    """
    def hashes(ws: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(ws) - WIDTH)
        return F.when(F.size(ws) >= WIDTH, F.transform(at, lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(WIDTH)])))

    return F.coalesce(F.get(F.transform(F.array(words), hashes), F.lit(0)), F.array().cast("array<long>"))


def _starts(shingles: Column, step: int) -> Column:
    return F.when(F.size(shingles) > 0, F.sequence(F.lit(1), F.size(shingles), F.lit(step)))


def min_hash(window: str, band: int) -> Column:
    """The least of a window's shingle hashes after turning their bits, so that other bits lead in each band."""
    turn = 3 * band + 1
    return F.array_min(F.transform(window, lambda h: F.shiftleft(h, turn).bitwiseOR(F.shiftrightunsigned(h, 64 - turn))))


def window_bands(texts: DataFrame, key: str, step: int) -> DataFrame:
    """``(key, band)``: the MinHashes of every window of ``shingles``, a row per window and band."""
    size = WINDOW - WIDTH + 1
    windows = (texts
               .select(key, F.explode(F.transform(F.array("shingles"), lambda s: F.transform(
                   _starts(s, step), lambda i: F.slice(s, i, F.lit(size))))[0]).alias("window")))
    return windows.select(key, F.explode(F.array(*[min_hash("window", i) for i in range(BANDS)])).alias("band"))


def scan_licenses(docs: DataFrame, templates: DataFrame | None = None, least_share: float = 0.8) -> DataFrame:
    """The license notices that each document holds.

    ``docs`` needs ``doc_id`` and ``text``, ``templates`` ``license`` and
    ``text`` (``NOTICES`` by default), and may list in ``unless`` the licenses
    beside which a template isn't reported; other columns are ignored.  Returns
    ``(doc_id, license, share)``, one row per document and license; ``share`` is
    the part of the best template's five-word shingles that the text holds.
    Shingles with one of the ``TELLING`` words must all be there.

    Case and punctuation don't count.  Null texts and texts under five words
    hold no notice, and templates under five words find none.  Rows that repeat a
    ``doc_id`` are one document.  Tables may be empty.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    templates = notice_templates(spark) if templates is None else templates
    unless = F.col("unless") if "unless" in templates.columns else F.array().cast("array<string>")
    templates = templates.select("license", unless.alias("unless"), license_words().alias("words"))
    telling = F.filter("shingles", lambda _, i: F.exists(F.slice("words", i + 1, F.lit(WIDTH)), lambda w: w.rlike(TELLING)))
    templates = (templates.withColumn("template", F.monotonically_increasing_id())
                 .withColumn("shingles", shingle_hashes(F.col("words")))
                 .withColumn("wanted", F.array_distinct("shingles")).withColumn("telling", telling).checkpoint()
                 .where(F.size("shingles") > 0))
    keys = window_bands(templates, "template", 1).select(F.col("band").alias("_band"), "template").distinct().checkpoint()
    read = docs.select("doc_id", license_words().alias("words")).select("doc_id", shingle_hashes(F.col("words")).alias("shingles"))
    candidates = (window_bands(read, "doc_id", STEP).join(broadcast_if_few(keys), F.col("band") == F.col("_band"))
                  .select(F.col("doc_id").alias("_id"), "template").distinct().checkpoint())
    named = candidates.join(broadcast_if_few(templates.select("template", "license", "unless", "wanted", "telling")), "template")
    held = (docs.select("doc_id", "text").join(broadcast_if_few(candidates.select("_id").distinct().checkpoint()),
                                               F.col("doc_id") == F.col("_id"), "left_semi")
            .select("doc_id", license_words().alias("words"))
            .select("doc_id", shingle_hashes(F.col("words")).alias("held")))
    share = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")
    found = (held.join(named, F.col("doc_id") == F.col("_id")).where(F.size(F.array_except("telling", "held")) == 0)
             .withColumn("share", share).where(F.col("share") >= least_share)
             .groupBy("doc_id").agg(F.collect_set(F.struct("license", "share", "unless")).alias("found")))
    named_alone = F.filter("found", lambda x: ~F.arrays_overlap(F.coalesce(x["unless"], F.array()), F.col("found.license")))
    return (found.select("doc_id", F.explode(named_alone).alias("one"))
            .groupBy("doc_id", F.col("one.license").alias("license")).agg(F.max("one.share").alias("share")))
