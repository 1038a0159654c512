"""Stages of the corpus pipeline on odd rows, with columns named as the operators' own."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, score string, n_lines string, epoch string"


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns(spark, stage):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = [(1, "some words of a text"), (2, "some words of a text"), (3, None), (4, ""), (5, "other words"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, None, "s", "a", "b", "c") for i, t in texts], SCHEMA)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    assert {(r.score, r.n_lines, r.epoch) for r in found.collect()} <= {("a", "b", "c")}
    assert stage(spark, docs.where("false"), folder).collect() == []
