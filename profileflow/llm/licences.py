"""Licences of documents: notices matched to templates, and inherited along directories.

Around each licence word, as many words as a known licence's wording has are compared with it by
the cosine of their TF-IDF vectors, so a notice may stand inside a longer line. The vectors are sparse, one row per text and term, and meet in a join on
the term. A document that is mostly a notice is a licence file and speaks for its directory; a
document without a notice takes the licence of the nearest directory above it that has one.

Everything is built-in DataFrame functions. Each distinct line is compared once, however many
documents carry it, and directories are joined with directories, not with documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.llm.storage import stored

# Usual wording of notices, by SPDX identifier.
TEMPLATES: dict[str, list[str]] = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License",
    ],
    "GPL-2.0-only": [
        "This work is licensed under the GNU General Public License, version 2.",
        "redistribute it and modify it under the terms of the GNU General Public License version 2",
    ],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "redistribute it and modify it under the terms of the GNU General Public License version 3",
    ],
    "LGPL-2.1-only": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0."],
    "EPL-2.0": ["Licensed under the Eclipse Public License, version 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-3.0": ["Licensed under CC BY 3.0.", "Creative Commons Attribution 3.0 Unported License"],
    "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0.", "Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": [
        "Licensed under CC BY-NC-SA 4.0.",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "LicenseRef-Proprietary": ["All rights reserved.", "Copyright. All rights reserved. No part may be reproduced without permission"],
}
# Every template has one of these; lines without them are no notices.
NOTICE = r"(?i)licen[sc]e|copyright|rights reserved|permission|redistribut|creative commons"
NOTICE_TERM = r"^(licen[sc]e|copyright|reserved|permission|redistribut|commons)"
# Names and versions: a notice and the wording it matches have the same ones.
TELLING = (
    r"^(mit|apache|gnu|lesser|library|affero|mozilla|eclipse|bsd|cc|commons|sa|nc|nd|sharealike|noncommercial|noderivatives"
    r"|reserved|\d(\.\d)?)$"
)
LEAST_COSINE = 0.6
LICENCE_FILE = 0.25  # share of a text that notices take up in a licence file


def terms(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)?"), F.lit(0))


def licences(
    docs: DataFrame, path: Column, text: str = "text", key: str = "doc_id", templates: Mapping[str, list[str]] = TEMPLATES
) -> DataFrame:
    """One row per document: ``key``, ``path``, ``licence``, ``cosine`` and ``licensed_by``.

    ``path`` has directories separated by ``/``. ``licensed_by`` is the document's own path where
    it has a notice (its best match counts, of equal ones the first by name), or the directory
    it inherits from; then ``cosine`` is null. Without either, ``licence`` is null. A directory
    with several licence files has the licence most of them name, of equal ones the first by name.
    ``key`` is unique. Null texts and texts without notices match nothing, a null path has no
    directories, and an empty table gives no rows.
    """
    rows = docs.select(F.col(key).alias("key"), path.alias("path"), F.col(text).alias("text"))
    lines = (
        rows.where(F.col("text").rlike(NOTICE))
        .select("key", F.length("text").alias("size"), F.explode(F.split("text", "\n")).alias("words"))
        .where(F.col("words").rlike(NOTICE))
        .withColumn("line", F.sha2("words", 256))
    )
    lines = stored(lines, "notices")
    matches = _matches(lines.select("line", "words"), templates)
    best = F.max_by(F.struct("licence", "cosine"), F.struct("cosine", -F.col("place"))).alias("best")
    found = lines.drop("words").join(matches, "line").groupBy("key").agg(
        best, (F.sum("said") >= LICENCE_FILE * F.first("size")).alias("is_file")
    )
    places = stored(
        rows.select("key", "path").join(found, "key", "left").select(
            "key", "path", F.regexp_extract("path", r"^(.*)/", 1).alias("directory"), "best.*", "is_file"
        ),
        "licences",
    )
    votes = places.where("is_file").groupBy("directory", "licence").agg(F.count("*").alias("n"))
    speaks = votes.groupBy(F.col("directory").alias("above")).agg(F.min_by("licence", F.struct(-F.col("n"), "licence")).alias("given"))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    inherited = (
        places.select("directory").where("directory is not null").distinct()
        .withColumn("above", F.explode(above))
        .join(speaks, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("from"))
    )
    return places.join(inherited, "directory", "left").select(
        F.col("key").alias(key),
        "path",
        F.coalesce("licence", "from.given").alias("licence"),
        "cosine",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("licensed_by"),
    )


def _matches(lines: DataFrame, templates: Mapping[str, list[str]]) -> DataFrame:
    """The licences each line names: ``line``, ``licence``, ``cosine``, ``place``.

    ``lines`` has a name (``line``) for the ``words`` of each. Words are never repeated: all joins are by
    that name. ``said`` is the length of the words in the line that name the licence.
    """
    spark = lines.sparkSession
    names = sorted(templates)
    known = spark.createDataFrame(
        [(name, place, wording) for place, name in enumerate(names) for wording in templates[name]],
        "licence string, place int, wording string",
    )
    # How telling a term is follows from all notices, each as often as it occurs, and the wordings.
    notices = lines.select(F.col("words").alias("notice"), F.lit(1).cast("long").alias("count"))
    notices = notices.union(known.select("wording", F.lit(1).cast("long")))
    count = notices.agg(F.sum("count")).first()[0]
    weight = (
        notices.select("count", F.explode(F.array_distinct(terms("notice"))).alias("term"))
        .groupBy("term")
        .agg((F.log(F.lit(count + 1.0) / F.sum("count")) + 0.1).alias("idf"))
    )

    def vectors(rows: DataFrame, name: str, *keep: str) -> DataFrame:
        """One row per text and term, scaled to length 1."""
        found = rows.select(name, *keep, F.explode(terms(name)).alias("term")).groupBy(name, *keep, "term").count()
        found = found.join(weight, "term").withColumn("weight", F.col("count") * F.col("idf"))
        length = found.groupBy(name, *keep).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
        return found.join(length, [name, *keep]).select(name, *keep, "term", (F.col("weight") / F.col("length")).alias(f"{name}_weight"))

    known = known.withColumn("n", F.size(terms("wording")))
    spans = stored(_spans(lines.dropDuplicates(["line"]), [r[0] for r in known.select("n").distinct().collect()]), "notice-spans")
    both = vectors(spans.select("span", "n").distinct(), "span", "n").join(
        F.broadcast(vectors(known, "wording", "licence", "place", "n")), ["term", "n"]
    )
    cosine = both.groupBy("span", "n", "licence", "place", "wording").agg(F.sum(F.col("span_weight") * F.col("wording_weight")).alias("cosine"))
    close = cosine.withColumn("cosine", F.round("cosine", 9)).where(
        (F.col("cosine") >= LEAST_COSINE) & (_telling("span") == _telling("wording"))
    )
    # A line that is all notice counts with its punctuation.
    said = F.when(F.col("line_terms") <= F.col("n"), F.col("line_length")).otherwise(F.length("span"))
    return spans.join(close, ["span", "n"]).groupBy("line", "licence", "place").agg(
        F.max("cosine").alias("cosine"), F.max_by(said, F.struct("cosine", said)).alias("said")
    )


def _telling(text: str) -> Column:
    """The names and versions in a text, in order; version 2.0 is version 2."""
    return F.array_sort(F.array_distinct(F.transform(
        F.filter(terms(text), lambda x: x.rlike(TELLING)), lambda x: F.regexp_replace(x, r"\.0$", "")
    )))


def _spans(lines: DataFrame, sizes: list[int]) -> DataFrame:
    """Every run of ``n`` terms around a licence word of a line, for each of ``sizes``."""
    places = F.filter(F.sequence(F.lit(1), F.size("terms")), lambda i: F.get("terms", i - 1).rlike(NOTICE_TERM))
    # Only the terms that such a run can have go on from here, not the whole line for each place.
    reach = max(sizes)
    around = lambda i: F.struct(F.least(i, F.lit(reach)).alias("at"), F.slice("terms", F.greatest(F.lit(1), i - reach + 1), F.least(i, F.lit(reach)) + reach - 1).alias("terms"))
    return (
        lines.select("line", F.length("words").alias("line_length"), terms("words").alias("terms"))
        .where(F.size("terms") > 0)
        .select("line", "line_length", F.size("terms").alias("line_terms"), F.explode(F.transform(places, around)).alias("near"))
        .select("line", "line_length", "line_terms", "near.*", F.explode(F.array(*map(F.lit, sizes))).alias("n"))
        .select("*", F.explode(F.sequence(F.greatest(F.lit(1), F.col("at") - F.col("n") + 1), F.col("at"))).alias("begin"))
        .select("line", "line_length", "line_terms", "n", F.array_join(F.slice("terms", F.col("begin"), F.col("n")), " ").alias("span"))
        .distinct()
    )
