"""Licence notices in texts.

A logistic regression over the notices' words and word pairs assigns each paragraph to a
licence family or to none. It is trained on the notices below, on parts of them, and on
all paragraphs of the corpus itself as the class of unknown text. The probability from which
a family is believed is set so that ordinary paragraphs almost never reach it. A notice
then counts only if the paragraph also has most word pairs of a template. Neighbouring
families share most of their words, so the template it has most of decides between them.

Notices stand on one line or are wrapped over several, so both single lines and runs of
consecutive lines are looked at.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.staging import staged

#: Customary notices by licence family.
TEMPLATES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is '
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ],
    "BSD": [
        "This code is released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "Creative Commons": [
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Mozilla": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
        "Licensed under the GNU Affero General Public License, version 3.",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ],
}
#: Sentences that share words with the notices but grant nothing.
NO_LICENCES = [
    "All rights reserved. No part of this publication may be reproduced without written permission.",
    "The driving licence is issued under the authority of the state.",
    "A new version of the software was released to the general public this week.",
    "This work is part of a free course; permission of the author is required for copies.",
    "He was licensed to practise medicine under the old law.",
]
UNKNOWN = "unknown"
FAMILIES = [*TEMPLATES, UNKNOWN]

#: Share of ordinary paragraphs that may pass for a notice before templates are compared.
FALSE_ALARMS = 0.001
#: Numbers of common words and word pairs of other text among which notices are learned.
AROUND = (0, 10, 20, 40)
#: Share of a template's word pairs from which a paragraph is no ordinary text.
ALIKE = 0.3

#: Lines joined at a time and how far apart such runs start: a notice of up to ``JOINED - STEP + 1`` lines lies within one.
JOINED, STEP = 16, 8


def paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, line_no, paragraph)``: the lines with a letter or digit of every whole text."""
    lines = docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "paragraph"))
    return lines.where(F.col("paragraph").rlike("[0-9A-Za-z]"))


def wrapped_paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(doc_id, line_no, block, paragraph)``: consecutive lines of every whole text together.

    A line without a letter or digit ends a paragraph; ``block`` is the line before its
    first. Longer paragraphs give overlapping runs of ``JOINED`` lines, each with the
    number of its first line.
    """
    lines = docs.select("doc_id", F.split(text, "\n").alias("lines"))
    gaps = F.expr("""concat(array(-1), filter(transform(lines, (l, i) -> if(l rlike '[0-9A-Za-z]', NULL, i)), i -> i IS NOT NULL),
        array(size(lines)))""")
    blocks = lines.where("size(lines) > 1").withColumn("gaps", gaps).select("doc_id", "lines", F.expr("""
        inline(filter(transform(gaps, (g, i) -> struct(g AS block, get(gaps, i + 1) - g - 1 AS length)), b -> b.length > 1))"""))
    starts = F.expr(f"sequence(block + 1, block + 1 + greatest(0, (length - {JOINED - STEP} - 1) div {STEP} * {STEP}), {STEP})")
    runs = blocks.select("doc_id", "lines", "block", "length", F.explode(starts).alias("line_no"))
    joined = F.expr(f"array_join(slice(lines, line_no + 1, least({JOINED}, block + 1 + length - line_no)), '\\n')")
    return runs.select("doc_id", "line_no", "block", joined.alias("paragraph"))


def with_words(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``words`` of each ``paragraph`` and its ``pairs`` of neighbouring words."""
    words = F.array_remove(F.split(F.lower("paragraph"), r"[^\p{L}\p{N}]+"), "")
    # Through explode, so that the text is not taken apart again for each use of its words.
    rows = rows.withColumn("words", F.explode(F.array(words)))
    before = F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0)))
    after = F.slice("words", 2, F.size("words"))
    return rows.withColumn("pairs", F.zip_with(before, after, lambda a, b: F.concat(a, F.lit(" "), b)))


def with_grams(rows: DataFrame, told: list) -> DataFrame:
    """``rows`` with the word pairs (``known_pairs``), and the words and pairs (``grams``), that ``paragraph`` shares with the notices ``told``."""
    def known(kind: str) -> Column:
        listed = sorted({gram for row in told for gram in row[kind]})
        return F.array_distinct(F.filter(kind, lambda gram: gram.isin(listed))).alias(f"known_{kind}")

    rows = with_words(rows).select(*[F.col(c) for c in rows.columns], F.inline(F.array(F.struct(known("words"), known("pairs")))))
    return rows.withColumn("grams", F.concat("known_words", "known_pairs")).drop("known_words")


def shares(templates: list, least: float) -> Column:
    """Share of each template's word pairs found in ``known_pairs``; 0 may stand for one below ``least``."""
    known = F.array(*[F.array(*map(F.lit, t["pairs"])) for t in templates])
    return F.transform(known, lambda t: F.when(
        F.size("known_pairs") >= least * F.size(t), F.size(F.array_intersect("known_pairs", t)) / F.size(t)).otherwise(0.0))


def known_notices(spark: SparkSession) -> DataFrame:
    """``(family, paragraph, words, pairs)`` of all templates and of the sentences that grant nothing."""
    return with_words(spark.createDataFrame(
        [(family, notice) for family, notices in TEMPLATES.items() for notice in notices]
        + [(UNKNOWN, sentence) for sentence in NO_LICENCES],
        "family string, paragraph string",
    ))


def train(plain: DataFrame, notices: DataFrame, told: list) -> tuple[PipelineModel, float]:
    """Fit the classifier of ``grams``; returns it with the least probability to believe.

    ``plain`` has the ``grams`` of all ordinary paragraphs of the corpus. All of them stand for
    unknown text, both in training and for that probability. Together they weigh as much as the notices.
    """
    words = F.split("paragraph", " ")
    parts = notices.select("family", F.explode(F.array(
        F.col("paragraph"),
        F.array_join(F.slice(words, F.lit(1), F.ceil(F.size(words) * 0.7).cast("int")), " "),
        F.array_join(F.slice(words, F.floor(F.size(words) * 0.3).cast("int") + 1, F.size(words)), " "),
    )).alias("paragraph"))
    # A wrapped notice comes with the lines around it, so each is also learned among the commonest words of other text.
    count = plain.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    common = [row["gram"] for row in count.orderBy(F.desc("count"), "gram").limit(max(AROUND)).collect()]
    around = F.array(*[F.array(*map(F.lit, common[:n])).cast("array<string>") for n in AROUND])
    labelled = with_grams(parts, told).select("family", "grams", F.explode(around).alias("other")) \
        .select("family", F.array_union("grams", "other").alias("grams"), F.lit(1.0).alias("weight"))
    weight = labelled.count() / max(1, plain.count())
    labelled = labelled.coalesce(1).unionByName(plain.select(F.lit(UNKNOWN).alias("family"), "grams", F.lit(weight).alias("weight")))
    labelled = labelled.withColumn("label", F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double") - 1)
    vocabulary = sorted({gram for row in told for gram in row["words"] + row["pairs"]})
    features = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="grams", outputCol="features", binary=True)
    regression = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=30, family="multinomial")
    model = Pipeline(stages=[features, regression]).fit(labelled.select("grams", "label", "weight"))
    known = 1 - vector_to_array("probability")[len(TEMPLATES)]
    least = model.transform(plain).agg(F.percentile_approx(known, 1 - FALSE_ALARMS)).first()[0]
    return model, max(0.5, least or 0.0)


def find_notices(docs: DataFrame, text: str = "text", resembles: float = 0.6) -> DataFrame:
    """Licence notices in whole texts: ``doc_id``, ``line_no``, ``family``, ``probability``, ``resemblance``, ``paragraph``.

    ``probability`` is that of any licence at all. One row per line that is a notice, and one per paragraph wrapped over several lines that
    has a notice which none of its lines has alone; its ``line_no`` is that of its first line.
    A notice wrapped over more than ``JOINED - STEP + 1`` lines of a longer paragraph may be missed.
    ``resembles`` is the share of a template's word pairs it must have. Texts that are null
    or have no notice give no row, and a repeated row gives its notices again.
    """
    notices = known_notices(docs.sparkSession)
    told = notices.collect()
    templates = [row for row in told if row["family"] != UNKNOWN]

    # Texts are taken apart once. Only paragraphs that resemble a template are kept as text.
    lines = paragraphs(docs, text).withColumn("block", F.lit(None).cast("int"))
    seen = with_grams(lines.unionByName(wrapped_paragraphs(docs, text)), told)
    least_share = min(ALIKE, resembles)
    alike = F.array_max(shares(templates, least_share)) >= least_share
    seen = seen.select("doc_id", F.col("line_no").cast("int"), "block", "grams", *[
        F.when(alike, F.col(name)).alias(name) for name in ("known_pairs", "paragraph")])
    seen = staged(seen, "licence_notices")
    model, least = train(seen.where("block IS NULL AND paragraph IS NULL").select("grams"), notices, told)

    known = 1 - vector_to_array("probability")[len(TEMPLATES)]
    likely = model.transform(seen.where("paragraph IS NOT NULL")).where(known >= least)
    likely = likely.select("doc_id", "line_no", "block", known.alias("probability"), "known_pairs", "paragraph")
    found = likely.withColumn("shares", shares(templates, resembles)).withColumn("resemblance", F.array_max("shares"))
    best = F.array_position("shares", F.col("resemblance")).cast("int")
    found = found.withColumn("families", F.array(*[F.lit(t["family"]) for t in templates]))
    found = found.withColumn("family", F.element_at("families", best))
    found = found.where(F.col("resemblance") >= resembles).withColumn(
        "has", F.expr(f"filter(transform(shares, (s, i) -> if(s >= {resembles} AND families[i] = family, i, NULL)), i -> i IS NOT NULL)"))

    near = Window.partitionBy("doc_id", "family").orderBy("line_no").rangeBetween(-STEP, JOINED - 1)
    found = found.withColumn("last", F.col("line_no") + F.size(F.split("paragraph", "\n")) - 1)
    found = found.withColumn("others", F.collect_list(F.struct("line_no", "block", "has")).over(near))
    others = F.expr("""flatten(transform(filter(others, o -> if(o.block IS NULL,
        o.line_no BETWEEN line_no AND last, o.block = block AND o.line_no < line_no)), o -> o.has))""")
    found = found.where(F.col("block").isNull() | (F.size(F.array_except("has", others)) > 0))
    return found.select("doc_id", "line_no", "family", "probability", "resemblance", "paragraph")
