"""Licences of files: notices matched to templates, then inherited down directories.

Lines, runs of a few lines and sentences that mention a licence are compared with
short templates by the cosine of their TF-IDF vectors, without comment signs, so
notices are found however they wrap. A file with such a notice has its own licence. A licence
file speaks for its directory, and files without a notice take the licence of the
nearest directory above them that has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.staging import staged

#: Notices and first lines of common licences, by SPDX name.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "The MIT License (MIT)"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3", "GNU General Public License Version 3, 29 June 2007", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License, version 2", "GNU General Public License Version 2, June 1991", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3, 29 June 2007", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3, 19 November 2007", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "Licensed under the BSD 3-Clause License"],
    "MPL-2.0": ["This source code form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
}
#: A passage is looked at only if it has one of these.
CUES = ["licen", "cc0", "permission is hereby", "redistribution and use", "public domain"]
#: Least cosine of a notice and its template.
SIMILAR = 0.7
#: Most lines of a run that is compared as one; longer notices are compared as sentences.
LINES = 3
#: Signs before the text of a comment line.
SIGNS = r"(?m)^[ \t]*(?:(?://+|/?\*+/?|#+|;+|--+|%+|<!--)[ \t]*)?"
#: Sentences end at full stops before a space, but for that of "v. 2.0"; version numbers stay whole.
STOP = r"(?<=[.!?])(?<!\b[vV]\.)\s+"
LICENCE_FILES = r"(?i)^(licen[cs]es?|copying|unlicense)([.-].*)?$"


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def passages(text: Column) -> Column:
    """Structs (text, single): runs of up to ``LINES`` lines, where ``single`` is 1 for one line, and whole sentences."""
    plain = F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), SIGNS, "")

    def passage(words: Column, single: Column) -> Column:
        return F.struct(words.alias("text"), single.cast("int").alias("single"))

    def lined(lines: Column) -> Column:
        def starting(k: Column) -> Column:
            return F.transform(F.sequence(F.lit(1), F.lit(LINES)), lambda n: passage(F.array_join(F.slice(lines, k, n), " "), n == 1))

        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(lines)), starting))

    lines = F.filter(F.split(plain, rf"\n+|{STOP}"), lambda line: F.trim(line) != "")
    # As a list of one, the lines are split once and not again for every run.
    runs = F.flatten(F.transform(F.filter(F.array(lines), lambda one: F.size(one) > 0), lined))
    sentences = F.split(plain, rf"\n\n+|{STOP}")
    return F.concat(runs, F.transform(sentences, lambda s: passage(F.translate(s, "\n", " "), F.lit(0))))


def _vectors(rows: DataFrame, keys: list[str], weights: DataFrame, rare: Column) -> DataFrame:
    """Unit TF-IDF vectors of ``text``, one row a term; terms without a weight count as the rarest."""
    counts = rows.select(*keys, F.explode(terms(F.col("text"))).alias("term")).groupBy(*keys, "term").count()
    weighted = counts.join(F.broadcast(weights), "term", "left").withColumn("w", F.col("count") * F.coalesce("idf", rare))
    length = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return weighted.join(length, keys).select(*keys, "term", (F.col("w") / F.col("length")).alias("w"))


def _templates(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    rows = [(f"{name}#{k}", name, text) for name, texts in templates.items() for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "template string, licence string, text string")


def match_notices(docs: DataFrame, path_col: str, text_col: str, templates: dict[str, list[str]]) -> DataFrame:
    """Columns path, licence and similarity: the best match among each file's notices."""
    text = F.col(f"`{text_col}`").cast("string")

    def cued(s: Column) -> Column:
        found = F.lit(False)
        for cue in CUES:
            found |= F.contains(F.lower(s), F.lit(cue))
        return found

    found = docs.where(cued(text)).select(F.col(f"`{path_col}`").alias("path"), F.explode(passages(text)).alias("own")).select("path", "own.*")
    found = found.where(cued(F.col("text")))
    # Each line counts once for how rare a term is, whatever runs it is part of.
    notices = staged(found.groupBy("text").agg(F.sum("single").alias("files")), "licence-notices")
    known = _templates(docs.sparkSession, templates)
    words = known.select(F.explode(F.array_distinct(terms(F.col("text")))).alias("term")).distinct()
    # How rare a template term is among the notices of the whole corpus; there are as many weights as template terms.
    seen = notices.select("files", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
    seen = seen.join(F.broadcast(words), "term").groupBy("term").agg(F.sum("files").alias("files"))
    total = notices.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]
    idf = words.join(seen, "term", "left").select("term", (1 + F.log((F.lit(total) + 1) / (F.coalesce("files", F.lit(0)) + 1))).alias("idf"))
    rare = 1 + F.log(F.lit(total + 1.0))
    a = _vectors(notices.select("text", F.col("text").alias("notice")), ["notice"], idf, rare)
    b = _vectors(known, ["template", "licence"], idf, rare).withColumnRenamed("w", "v")
    close = a.join(F.broadcast(b), "term").groupBy("notice", "template", "licence").agg(F.sum(F.col("w") * F.col("v")).alias("similarity"))
    best = close.where(F.col("similarity") >= SIMILAR).groupBy("notice").agg(F.max(F.struct("similarity", "licence")).alias("best"))
    files = found.join(best, F.col("text") == F.col("notice"))
    files = files.groupBy("path").agg(F.max("best").alias("best"))
    return files.select("path", "best.licence", F.round("best.similarity", 6).alias("similarity"))


def folder(path: Column) -> Column:
    """The directory of a path; the root is an empty string."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(
    docs: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, list[str]] | None = None
) -> DataFrame:
    """One row per file: ``path``, ``licence``, ``similarity`` and ``from_folder``.

    ``similarity`` is that of the file's own notice. ``from_folder`` is the
    directory that a licence was inherited from, null for a file with its own
    notice. A file that matches nothing and has no licensed directory above it
    has a null licence, as has one with a null path and no notice. Where a file
    has several notices the closest match counts, then the last name; the same
    holds for several licence files in a directory. Other columns are ignored,
    and repeated rows each give a row.
    """
    own = staged(match_notices(docs, path_col, text_col, templates or TEMPLATES), "licences")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    licensed = own.where(name.rlike(LICENCE_FILES)).groupBy(folder(F.col("path")).alias("above"))
    licensed = licensed.agg(F.max(F.struct("similarity", "licence")).licence.alias("inherited"))
    files = docs.select(F.col(f"`{path_col}`").alias("path")).withColumn("folder", folder(F.col("path")))
    # Ancestors of each directory, not of each file: 'a/b' has 'a/b', 'a' and ''.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    ancestors = files.select("folder").where("folder is not null").distinct().withColumn("above", F.explode(F.array_distinct(above)))
    nearest = ancestors.join(licensed, "above").groupBy("folder").agg(F.max(F.struct(F.length("above").alias("n"), "above", "inherited")).alias("near"))
    found = files.join(own, "path", "left").join(nearest, "folder", "left")
    return found.select(
        "path",
        F.coalesce("licence", "near.inherited").alias("licence"),
        "similarity",
        F.when(F.col("licence").isNull(), F.col("near.above")).alias("from_folder"),
    )
