"""Licence notices in texts, found sentence by sentence.

A multinomial logistic regression over hashed words and word pairs names the licence family
of every sentence that talks of licences, or none. It learns from wordings of each family,
from sentences that use the same words without naming a known licence, and from lines of the
corpus. A family counts only above the probability that held-out sentences of no family reach.
A comparison with the family's own names and texts then confirms the prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.tables import stored

# What each licence is called in running text.
NAMES = {
    "AGPL": ("GNU Affero General Public License", "Affero GPL", "AGPLv3"),
    "Apache": ("Apache License", "Apache 2.0 License", "Apache Software License"),
    "BSD": ("BSD License", "BSD-style license", "3-Clause BSD License", "2-Clause BSD License"),
    "Boost": ("Boost Software License",),
    "CC": ("Creative Commons Attribution", "Creative Commons License", "CC BY", "CC BY-NC", "CC BY-SA"),
    "CC0": ("CC0 1.0 Universal", "Creative Commons Zero"),
    "EPL": ("Eclipse Public License",),
    "GPL": ("GNU General Public License", "GNU GPL", "GPLv2", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPLv3"),
    "MIT": ("MIT License", "Expat License"),
    "MPL": ("Mozilla Public License",),
    "Unlicense": ("The Unlicense",),
    "Zlib": ("zlib License",),
}
# Short identifiers that stand after "License:" or in an SPDX tag.
TAGS = {
    "AGPL": ("AGPL-3.0", "AGPLv3"),
    "Apache": ("Apache-2.0", "Apache 2"),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause", "BSD"),
    "Boost": ("BSL-1.0",),
    "CC": ("CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0"),
    "CC0": ("CC0-1.0",),
    "EPL": ("EPL-2.0", "EPL-1.0"),
    "GPL": ("GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1", "LGPL-3.0", "LGPLv3"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "Unlicense": ("Unlicense",),
    "Zlib": ("Zlib",),
}
# Opening sentences of licences that do not name themselves there.
TEXTS = {
    "Apache": ("you may not use this file except in compliance with the License",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "Boost": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
    ),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty",),
}
# Words of which every notice holds one; other sentences are of no family.
TELLING = (
    "license", "licence", "licensed", "licenses", "licensing", "unlicense", "spdx", "permission", "redistribution",
    "redistribute", "unencumbered", "warranty", "copyright", "commons", "cc", "cc0", "gpl", "gplv2", "gplv3", "lgpl", "lgplv3", "agpl", "agplv3",
)
LEADS = ("Licensed under the", "Released under the", "Distributed under the")
WORDINGS = (
    *(f"{lead} {{}}" for lead in LEADS),
    "{}",
    "This work is licensed under the {}, version 3",
    "you can redistribute it and/or modify it under the terms of the {}",
    "This file is subject to the terms of the {}, v. 2.0",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "See the {} for more details",
    "Licensed under {} 4.0",
)
# Names of no known family, to be read in the same wordings, and other talk of licences.
OTHER_NAMES = (
    "Artistic License", "Acme Public License", "Commercial Software License", "Standard License Agreement", "Open Data License",
    "General Terms of Use", "Public Transport License", "same terms as before", "new label", "old bridge",
)
OTHER_TEXTS = (
    "All rights reserved",
    "A driving license is needed to rent a car",
    "The general lost the public license of the restaurant",
    "Permission to enter the building was granted by the guard",
    "Permission is hereby refused to any person without a ticket",
    "The warranty covers parts and labour for two years",
    "Copyright law protects the authors of software",
    "The office at MIT sells a license for the laboratory",
    "An Apache pilot needs a military license",
    "The software is provided under a proprietary license without any source code",
)
FAMILIES = ("none", *NAMES)
ORDINARY = 4_000
"""Lines of the corpus that the model learns from, at most; half as many calibrate it."""
MATCH = 0.75
"""Part of a name's or text's word pairs that a sentence must hold."""
SENTENCE_END = r"(?<=[.!?;])(?=\s)|(?<=\n)(?=[^\S\n]*\n)"
BLOCK = 200
"""Sentences of a text that are looked at together; bounds the size of a row."""
NO_WORD = r"[^\p{L}\p{N}.]+|\.(?!\p{N})"


def _words(text: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(text), NO_WORD), lambda w: w != "")


def _telling(text: F.Column) -> F.Column:
    return F.arrays_overlap(F.split(F.lower(text), NO_WORD), F.array(*map(F.lit, TELLING)))


def _breaks(text: F.Column) -> F.Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def _grams(sentences: DataFrame) -> DataFrame:
    """Add `placed`, the words and word pairs of a sentence with their lines, and `grams`, the different ones."""
    words = F.flatten(F.transform(
        F.split("sentence", "\n"), lambda x, i: F.transform(_words(x), lambda w: F.struct(i.alias("line"), w.alias("gram")))
    ))
    ahead = F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0)))
    near = F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.zip_with(near, ahead, lambda a, b: F.struct(a["line"].alias("line"), F.concat_ws(" ", a["gram"], b["gram"]).alias("gram")))
    placed = sentences.withColumn("words", words).withColumn("placed", F.concat("words", pairs)).drop("words")
    return placed.withColumn("grams", F.array_distinct(F.col("placed.gram")))


def telling_sentences(documents: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0) and sentence, for sentences that hold a telling word.

    A sentence ends at a full stop or the like, or at a blank line; it may run over lines.
    """
    # Exploding a single element keeps Spark from splitting the text anew for each block.
    pieces = F.explode(F.array(F.split("text", SENTENCE_END)))
    likely = documents.where(_telling(F.col("text"))).select("doc_id", pieces.alias("all"))
    starts = F.sequence(F.lit(0), F.size("all") - 1, F.lit(BLOCK))
    blocks = likely.select("doc_id", F.transform(starts, lambda i: F.slice("all", i + 1, F.lit(BLOCK))).alias("blocks"))
    breaks = F.transform("blocks", lambda b: _breaks(F.array_join(b, "")))
    rows = blocks.select("doc_id", breaks.alias("breaks"), F.posexplode("blocks").alias("nth", "block"))
    earlier = F.aggregate(F.slice("breaks", F.lit(1), F.col("nth")), F.lit(0), lambda a, b: a + b)
    told = F.filter(F.transform("block", lambda s, i: F.struct(i.alias("at"), s.alias("sentence"))), lambda x: _telling(x["sentence"]))
    found = rows.select("doc_id", earlier.alias("earlier"), "block", F.explode(told).alias("told"))
    before = _breaks(F.array_join(F.slice("block", F.lit(1), F.col("told.at")), ""))
    return found.select("doc_id", (F.col("earlier") + before).alias("line_no"), "told.sentence")


@dataclass(frozen=True)
class LicenseModel:
    """A trained regression and the probability from which a family counts."""

    regression: LogisticRegressionModel
    terms: HashingTF
    least: float


def _templates(spark: SparkSession) -> list[tuple[str, list[str]]]:
    """Family and word pairs of every name, with and without a lead, tag and text; one word stands for itself."""
    rows = [(f, x) for f, names in NAMES.items() for name in names for x in (name, *(f"{lead} {name}" for lead in LEADS))]
    rows += [(f, f"{before} {tag}") for f, tags in TAGS.items() for tag in tags for before in ("License", "Identifier")]
    rows += [(f, text) for f, texts in TEXTS.items() for text in texts]
    rows += [(f, f"redistribute it and/or modify it under the terms of the {NAMES[f][0]}") for f in ("AGPL", "GPL", "LGPL")]
    made = _grams(spark.createDataFrame(rows, "family string, sentence string"))
    return [(r.family, [g for g in r.grams if " " in g] or r.grams) for r in made.select("family", "grams").collect()]


def _compared(sentences: DataFrame, templates: list[tuple[str, list[str]]]) -> DataFrame:
    """Add `own` and `rival`, the closest templates of `family` and of the others, and the line where the own one `begins`."""
    known = F.array(*(
        F.struct(F.lit(family).alias("family"), F.array(*map(F.lit, grams)).alias("wanted"))
        for family, grams in templates
    ))
    fits = F.transform(known, lambda t: F.struct(
        (F.size(F.array_intersect(t["wanted"], "shared")) / F.size(t["wanted"])).alias("match"),
        F.size(t["wanted"]).alias("size"), t["family"].alias("family"), F.array_intersect(t["wanted"], "shared").alias("held"),
    ))
    close = sentences.withColumn("fits", F.filter(fits, lambda t: t["match"] >= MATCH))
    own = F.filter("fits", lambda t: t["family"] == F.col("family"))
    other = F.filter("fits", lambda t: t["family"] != F.col("family"))
    # A notice begins on the last line from which on the sentence holds all that it shares with the template.
    begins = F.array_min(F.transform("own.held", lambda g: F.element_at(
        "backwards", F.array_position(F.col("backwards.gram"), g).cast("int")
    )["line"]))
    return (
        close.withColumn("own", F.array_max(own))
        .withColumn("rival", F.array_max(other))
        .withColumn("backwards", F.reverse("placed"))
        .withColumn("begins", begins)
    )


def sampled_lines(documents: DataFrame, most: int) -> DataFrame:
    """Different lines with the lowest hashes (place), at most so many; copies count once."""
    lines = documents.select(F.explode(F.split("text", "\n")).alias("paragraph")).where("trim(paragraph) != ''")
    lines = lines.select("paragraph", F.xxhash64("paragraph").alias("place"))
    last = lines.select("place").distinct().orderBy("place").limit(most).agg(F.max("place")).first()[0]
    return lines.where(F.col("place") <= F.lit(last).cast("long")).distinct()


def _wordings() -> list[tuple[str, str]]:
    """Family and sentence of everything that the model learns from beside the corpus."""
    named = [(f, w.format(name)) for f, names in NAMES.items() for name in names for w in WORDINGS]
    tagged = [
        (f, f"{before}: {tag}{after}") for f, tags in TAGS.items() for tag in tags
        for before in ("License", "SPDX-License-Identifier") for after in ("", "-or-later")
    ]
    spans = []
    for family, texts in TEXTS.items():
        for words in map(str.split, texts):
            spans += [(family, " ".join(part)) for cut in range(0, len(words) // 2, 2) for part in (words[cut:], words[: len(words) - cut])]
    other = [("none", w.format(name)) for name in OTHER_NAMES for w in WORDINGS]
    return named + tagged + spans + other + [("none", text) for text in OTHER_TEXTS]


def train(documents: DataFrame) -> LicenseModel:
    """Learn from wordings of each family, and from a bounded sample of the corpus's lines.

    The sample is taken by a hash of the lines and leaves out those with telling words, which
    may be notices themselves. A third of it and of the wordings of no family is held out, to
    find the probability that no more than one in a hundred of them reaches.
    """
    ordinary = sampled_lines(documents, ORDINARY * 3 // 2).where(~_telling(F.col("paragraph")))
    wordings = documents.sparkSession.createDataFrame(_wordings(), "family string, sentence string")
    examples = wordings.unionByName(ordinary.select(F.lit("none").alias("family"), F.col("paragraph").alias("sentence")))
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    terms = HashingTF(numFeatures=1 << 14, inputCol="grams", outputCol="features", binary=True)
    apart = (F.col("family") == "none") & (F.pmod(F.xxhash64(F.lit("held out"), "sentence"), F.lit(3)) == 0)
    examples = _grams(examples).select("grams", label.cast("double").alias("label"), apart.alias("apart"), _telling(F.col("sentence")).alias("told"))
    examples = terms.transform(stored(examples, "license_examples"))
    regression = LogisticRegression(maxIter=40, regParam=1e-3, family="multinomial").fit(examples.where("NOT apart"))
    reached = regression.transform(examples.where("apart AND told")).agg(F.percentile(1 - _chances()[0], F.lit(0.99))).first()[0]
    return LicenseModel(regression, terms, min(0.9, max(0.5, reached or 0.0)))


def _chances() -> F.Column:
    return vector_to_array("probability")


def find_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices in documents: doc_id, line_no (from 0), family, probability and match.

    A sentence is reported once, on the line where its notice begins. `match` is the part of
    the closest name or text of the family that it holds; no other family may come closer.
    Null and empty texts have no sentences; repeated rows are reported each. Other columns
    are not read.
    """
    scored = model.regression.transform(model.terms.transform(_grams(telling_sentences(documents))))
    named = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
    templates = _templates(documents.sparkSession)
    known = F.array(*map(F.lit, sorted({gram for _, grams in templates for gram in grams})))
    likely = scored.select(
        "doc_id", "line_no", "placed", F.array_intersect(known, "grams").alias("shared"),
        named.alias("family"), F.array_max(_chances()).alias("probability"),
    )
    likely = stored(likely.where((F.col("family") != "none") & (F.col("probability") >= model.least)), "likely_notices")
    closest = F.col("own.match") >= F.coalesce("rival.match", F.lit(0.0))
    return _compared(likely, templates).where(closest).select(
        "doc_id", (F.col("line_no") + F.col("begins")).alias("line_no"), "family", "probability", F.col("own.match").alias("match")
    )
