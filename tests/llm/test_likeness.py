"""Corpus likeness marks its target by ids, moves no texts for it and leaves no shuffle files behind."""

from __future__ import annotations

import tempfile
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loomstar.llm import lm_scoring, queries
from loomstar.llm.tables import brief_shuffles, stored


def test_a_table_of_ids_is_a_target_too(spark):
    texts = [(i // 2 if i % 7 else None, f"w{i % 5} w{i % 3} w{i % 4} w{i}") for i in range(60)] + [(3, None), (4, "")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*range(0, 30, 3)] * 2 + [None, 99]], "doc_id long")
    by_ids, by_condition, by_none = (
        sorted((str(r.doc_id), r.n_words, round(r.target_loss, 9), round(r.background_loss, 9)) for r in lm_scoring.score(documents, target).collect())
        for target in (ids, F.col("doc_id") % 3 == 0, ids.where("false"))
    )
    assert by_ids == by_condition != by_none and len(by_ids) == len(by_none) == 62


def test_texts_stay_in_place_while_good_ones_are_marked(spark, sf0001, monkeypatch):
    plans = {}

    def kept(rows, name):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return stored(rows, name)

    monkeypatch.setattr(lm_scoring, "stored", kept)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert queries.corpus_likeness(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange" not in plans["text_parts"]


def test_brief_shuffles_leave_no_files(spark):
    files = lambda: set(Path(tempfile.gettempdir()).glob("blockmgr-*/*/shuffle_*.data"))
    setting, start = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", files()
    stored(spark.range(1000).repartition(3, "id"), "kept")
    assert files() - start
    start = files()
    with pytest.raises(ZeroDivisionError), brief_shuffles(spark):
        assert stored(spark.range(1000).repartition(3, "id"), "brief").count() == 1000
        1 / 0
    assert spark.conf.get(setting) == "false"
    for _ in range(50):
        if not files() - start:
            break
        time.sleep(0.2)
    assert not files() - start
