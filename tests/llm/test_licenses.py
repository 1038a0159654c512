"""Licence notices in wordings that the model did not learn from, and talk that names no licence."""

from __future__ import annotations

import os

import pytest

from loomstar.llm import licenses

NOTICES = [
    ("LGPL", 0, "you may redistribute this library under the GNU Lesser General\nPublic License as you see fit"),
    ("AGPL", 0, "Published under the GNU Affero General Public License, version 3, by its authors"),
    ("GPL", 1, "A small tool\nOffered to everybody under the GNU General Public License"),
    ("ISC", 0, "made available under the ISC license"),
    ("EPL", 0, "This program is made available under the terms of the Eclipse Public License 2.0"),
    ("GPL", 0, "License: GPLv3"),
    ("MIT", 0, "// SPDX-License-Identifier: MIT"),
    ("Apache", 0, "# SPDX-License-Identifier: Apache-2.0"),
    ("Boost", 0, "You can use it under the Boost Software License, Version 1.0."),
    ("Unlicense", 0, "This is free and unencumbered software\nreleased into the public domain."),
    ("MPL", 0, "The code is published subject to the Mozilla Public License 2.0"),
]
OTHERS = [
    "Use under the Acme Private License is forbidden",
    "you need a fishing license and the permission of the owner",
    "SPDX-License-Identifier: WTFPL",
    "The general gave his public license back to the office",
    "All warranty claims end after two years",
    None,
    "",
]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet"))


def found(spark, texts, model):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, family string")
    return {(r.doc_id, r.line_no, r.family) for r in licenses.find_licenses(frame, model).collect()}


def test_every_notice_has_a_telling_word(spark):
    texts = [(t,) for family in licenses.TEXTS.values() for t in family]
    texts += [(n,) for family in licenses.NAMES.values() for n in family]
    frame = spark.createDataFrame(texts, "text string")
    assert frame.where(~licenses._telling(frame["text"])).collect() == []


def test_unseen_wordings_and_other_talk(spark, model):
    texts = [text for _, _, text in NOTICES] + OTHERS
    assert found(spark, texts, model) == {(i, line, family) for i, (family, line, _) in enumerate(NOTICES)}


def test_notices_in_a_very_long_text(spark, model):
    lines = ["It rained on the hill."] * 30_000
    places = [0, 199, 200, 15_000, 29_999]
    for at in places:
        lines[at] = "Released under the MIT License."
    endless = "word " * 300_000 + "\nReleased under the MIT License"
    assert found(spark, ["\n".join(lines), endless], model) == {*((0, at, "MIT") for at in places), (1, 1, "MIT")}
