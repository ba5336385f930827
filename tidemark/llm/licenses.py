"""Find licence notices in documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import WIDTH, once, shingles, text_key, word_list
from tidemark.llm.tables import broadcast_upto, written
from tidemark.sources.tables import read_table

# Licence (SPDX name) and a notice that grants it, as authors put them into texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); '
        "you may not use this file except in compliance with the License.",
    ),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation, version 3",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

WINDOW, STEP = 8, 4  # shingles in a text window, and from one window to the next
BANDS = 16  # bands of one MinHash value: two windows that share 4 of every 10 shingles meet with 99.97%


def band_values(window: Column) -> Column:
    """One MinHash value of a window for each band: the smallest shingle hash after flipping the band's bits."""
    bands = F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(band))
    return F.transform(bands, lambda flips: F.array_min(F.transform(window, lambda s: s.bitwiseXOR(flips))))


def windows(text: Column, step: int) -> Column:
    """The text's windows: where each begins and its shingles."""
    return once(
        shingles(text),
        lambda s: F.transform(
            F.when(F.size(s) > 0, F.sequence(F.lit(0), F.greatest(F.size(s) - 1, F.lit(0)), F.lit(step))).otherwise(
                F.array().cast("array<int>")
            ),
            lambda at: F.struct(at.alias("at"), F.slice(s, at + 1, F.lit(WINDOW)).alias("shingles")),
        ),
    )


def numbered(text: Column) -> Column:
    """For each word of a notice that has a digit, the shingles that hold it."""
    words = word_list(text)
    at = F.filter(F.transform(words, lambda word, k: F.when(word.rlike("[0-9]"), k)), lambda k: k.isNotNull())
    first = F.transform(at, lambda k: F.struct(F.greatest(k - WIDTH + 1, F.lit(0)).alias("first"), k.alias("last")))
    return once(shingles(text), lambda s: F.transform(first, lambda k: F.slice(s, k["first"] + 1, k["last"] - k["first"] + 1)))


def brief_notices(texts: DataFrame, notices: DataFrame) -> DataFrame:
    """Texts that contain all words of a notice too short for a shingle, in a row."""
    words = F.size(word_list(F.col("text")))
    brief = written(notices.select("license", "text", words.alias("words")).where(f"words between 1 and {WIDTH - 1}"), "brief-notices")
    found = texts.select("doc_key", F.lit("").alias("license"), F.lit(0).alias("word")).limit(0)
    for (width,) in brief.select("words").distinct().collect():
        wanted = brief.where(F.col("words") == width).select("license", shingles(F.col("text"), width)[0].alias("shingle")).distinct()
        runs = texts.select("doc_key", F.posexplode(shingles(F.col("text"), width)).alias("word", "shingle"))
        found = found.union(runs.join(broadcast_upto(wanted), "shingle").select("doc_key", "license", "word"))
    return found.select("doc_key", "license", F.lit(1.0).alias("containment"), "word")


def license_notices(documents: DataFrame, notices: DataFrame, containment: float = 0.8) -> DataFrame:
    """Texts that contain a licence notice.

    Every text is cut into overlapping windows whose MinHash bands retrieve the notices that share
    them.  Windows that begin with no shingle of any notice cannot lead to one and are not hashed.
    Notices shorter than a window are retrieved by windows of one shingle: of their smallest
    hashes, so many are looked up that one must agree.  A retrieved notice counts if the text has at
    least the part ``containment`` of its distinct five-word shingles, among them one for each number in the
    notice, so that another version of a licence does not count.  Notices of fewer than five words must
    occur word for word.

    ``notices`` has ``notice_id``, ``license`` and ``text``.  Returns ``doc_key`` (see ``text_key``), ``license``,
    the best ``containment`` and ``word``, about where in the text the first such notice begins, for
    each text and licence; equal texts give one row.  Null texts and notices without words match nothing.
    """
    sets = notices.select("notice_id", "license", F.array_distinct(shingles(F.col("text"))).alias("notice"), "text")
    sets = sets.withColumn("numbers", numbered(F.col("text")))
    sets = written(sets.where(F.size("notice") > 0), "notices")
    short = F.size("notice") < WINDOW
    sure = F.floor(F.size("notice") * (1 - containment) + 1e-9).cast("int") + 1
    keys = F.when(short, F.slice(F.array_sort("notice"), F.lit(1), sure)).otherwise(F.col("notice"))
    keys = written(sets.select("notice_id", short.alias("short"), F.explode(keys).alias("shingle")), "notice-shingles")
    bands = sets.where(~short).select("notice_id", F.explode(windows(F.col("text"), 1)).alias("w"))
    bands = bands.where(F.size("w.shingles") == WINDOW).select("notice_id", F.explode(band_values(F.col("w.shingles"))).alias("value"))
    bands = written(bands.distinct(), "notice-bands")

    texts = documents.where("text is not null").select(text_key(F.col("text")).alias("doc_key"), "text")
    cut = texts.select("doc_key", F.explode(windows(F.col("text"), STEP)).alias("w"))
    begun = cut.select("doc_key", "w", F.explode(F.slice("w.shingles", 1, STEP)).alias("shingle"))
    begun = written(begun.join(broadcast_upto(keys), "shingle").select("doc_key", "w", "notice_id", "short").distinct(), "windows")
    alike = begun.where("not short").select("doc_key", "w").distinct()
    alike = alike.select("doc_key", "w.at", F.explode(band_values(F.col("w.shingles"))).alias("value"))
    alike = alike.join(broadcast_upto(bands), "value").select("doc_key", "notice_id", "at")
    retrieved = begun.where("short").select("doc_key", "notice_id", "w.at").union(alike)
    retrieved = retrieved.groupBy("doc_key", "notice_id").agg(F.min("at").alias("word"))
    retrieved = written(retrieved, "retrieved")
    found = texts.join(broadcast_upto(retrieved), "doc_key").join(broadcast_upto(sets.drop("text")), "notice_id")
    held = once(shingles(F.col("text")), lambda own: F.array_intersect(own, F.col("notice")))
    part = once(
        held,
        lambda part: F.when(
            F.forall("numbers", lambda number: F.arrays_overlap(number, part)), F.size(part) / F.size("notice")
        ),
    )
    found = found.select("doc_key", "license", part.alias("containment"), "word").where(F.col("containment") >= containment)
    found = found.union(brief_notices(texts, notices))
    return found.groupBy("doc_key", "license").agg(F.max("containment").alias("containment"), F.min("word").alias("word"))


def known_notices(spark: SparkSession) -> DataFrame:
    """The notices above as a table."""
    rows = [(nth, license_, text) for nth, (license_, text) in enumerate(NOTICES)]
    return spark.createDataFrame(rows, "notice_id int, license string, text string")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that carry a licence notice, with the licence and where its notice begins."""
    documents = read_table(spark, folder, "documents")
    found = written(license_notices(documents, known_notices(spark)), "licenses")
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("doc_key"))
    return keyed.join(broadcast_upto(found), "doc_key").select("doc_id", "license", "containment", "word")
