"""Licences of files, from notices in their text and licence files above them.

A text is cut into notices at tags, line breaks and sentence ends. A notice is
compared with licence templates by the cosine of TF-IDF vectors, with document
frequencies from the scanned corpus. Only notices that hold one of the telling
terms are scored: without any of these no template can reach the threshold. Files
without a notice of their own take the licence of the nearest directory above them
that has a licence file, found by joining each path's ancestors.

All steps are DataFrame operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftline.llm.scratch import Scratch

#: Notices that name a licence, as they stand in headers and licence files.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
THRESHOLD = 0.75
#: File names that state the licence of their directory. A name that is empty is the
#: directory's own page.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|copyright|notice|index)?(\.\w+)?$"
_BREAKS = r"<[^>]*>|[\r\n]+|(?<=[.!?])\s+"
_GAPS = r"[^\p{L}\p{N}.]+|\.(?!\d)"


def template_terms(text: str) -> list[str]:
    """Words of a template as the scan cuts them: numbers keep their points."""
    return [t for t in re.split(r"[^a-z0-9.]+|\.(?!\d)", text.lower()) if t]


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _GAPS), lambda t: t != "")


def template_weights(frequencies: dict[str, int], total: int) -> tuple[dict[str, float], list[tuple[int, str, str, float]]]:
    """IDF of each template term, and unit vectors as (template, licence, term, weight)."""
    idf = {t: math.log((1 + total) / (1 + n)) + 1 for t, n in frequencies.items()}
    rows = []
    for number, (licence, text) in enumerate(TEMPLATES):
        weights = {t: n * idf[t] for t, n in Counter(template_terms(text)).items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        rows += [(number, licence, t, w / norm) for t, w in weights.items()]
    return idf, rows


def telling_terms(weights: list[tuple[int, str, str, float]], threshold: float) -> list[str]:
    """Terms of which a text must hold one to reach the threshold with any template.

    A template's other terms together weigh less than the threshold.
    """
    telling = set()
    for number in {row[0] for row in weights}:
        rest = 1.0
        for weight, term in sorted(((w, t) for n, _, t, w in weights if n == number), reverse=True):
            if rest < threshold**2 - 1e-9:
                break
            telling.add(term)
            rest -= weight * weight
    return sorted(telling)


def scan_licences(files: DataFrame, file_id: str = "page_id", path: str = "url", text: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """file_id, path, licence, cosine, notice and inherited_from, one row per input row.

    path may be a URL; scheme, query and fragment are dropped. licence is null where
    neither the text nor a directory above names one. Of several notices the nearest to
    a template counts, ties by licence name. Null texts and paths find nothing; rows that
    share a file_id are told apart by a number of their own.
    """
    spark = files.sparkSession
    scratch = Scratch(spark, "license-scan")
    vocabulary = sorted({t for _, body in TEMPLATES for t in template_terms(body)})
    known = F.array(*map(F.lit, vocabulary))
    place = F.regexp_replace(F.col(path), r"^\w+://|[?#].*$", "")
    pages = files.select(F.col(file_id).alias("file_id"), place.alias("path"), F.col(text).alias("text"))

    present = pages.select(F.explode(F.array_intersect(_terms(F.col("text")), known)).alias("term")).groupBy("term").count()
    frequencies = dict.fromkeys(vocabulary, 0) | {row["term"]: row["count"] for row in present.collect()}
    total = files.count()
    idf, weights = template_weights(frequencies, total)
    rarest = math.log(1 + total) + 1

    cut = F.filter(F.split("text", _BREAKS), lambda s: F.arrays_overlap(_terms(s), F.array(*map(F.lit, telling_terms(weights, threshold)))))
    rows = scratch.save(pages.select(F.monotonically_increasing_id().alias("row"), "file_id", "path", cut.alias("notices")))
    notices = rows.select("row", F.posexplode("notices").alias("part", "notice"))
    terms = notices.select("row", "part", "notice", F.explode(_terms(F.col("notice"))).alias("term"))
    counted = terms.groupBy("row", "part", "notice", "term").agg(F.count(F.lit(1)).alias("n"))
    # templates are few and fixed, so their vectors fit every task
    vectors = spark.createDataFrame(weights, "template int, licence string, term string, weight double")
    scale = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    weighed = counted.join(scale, "term", "left").withColumn("value", F.col("n") * F.coalesce("idf", F.lit(rarest)))
    norms = weighed.withColumn("norm", F.sqrt(F.sum(F.col("value") ** 2).over(Window.partitionBy("row", "part"))))
    cosines = (
        norms.join(F.broadcast(vectors), "term")
        .groupBy("row", "part", "notice", "template", "licence")
        .agg((F.sum(F.col("value") * F.col("weight")) / F.first("norm")).alias("cosine"))
        .where(F.col("cosine") >= threshold)
    )
    best = cosines.groupBy("row").agg(F.min(F.struct((-F.round("cosine", 9)).alias("far"), "licence", "notice")).alias("best"))
    direct = scratch.save(
        rows.drop("notices").join(best, "row", "left").select("row", "file_id", "path", F.col("best.licence").alias("licence"), (-F.col("best.far")).alias("cosine"), "best.notice")
    )

    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    stated = direct.where(F.col("licence").isNotNull() & (F.size(parts) > 1) & F.element_at(parts, -1).rlike(LICENCE_FILE))
    folders = scratch.save(
        stated.groupBy(folder.alias("folder")).agg(F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("best")).select("folder", F.col("best.licence").alias("above"))
    )
    depths = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 1))
    above = direct.where("licence is null").select("row", F.explode(depths).alias("depth"), parts.alias("parts"))
    above = above.select("row", "depth", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("folder"))
    nearest = above.join(folders, "folder").groupBy("row").agg(F.max(F.struct("depth", "above", "folder")).alias("near"))
    return direct.join(nearest, "row", "left").select(
        F.col("file_id").alias(file_id), "path", F.coalesce("licence", "near.above").alias("licence"), "cosine", "notice", F.col("near.folder").alias("inherited_from")
    )
