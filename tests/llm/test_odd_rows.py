"""Operators on small tables with nulls, empty texts, ties, repeated rows and clashing names.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from loomstar.llm import (
    exact_dedup,
    language_id,
    licenses,
    line_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    quality,
    queries,
    sentence_pieces,
    vector_search,
)
from loomstar.llm.components import connected
from loomstar.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, lang string, source string, slice string, score string, block int, line string"


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with missing values, and columns named as ones the operators use inside."""
    long = " ".join(f"wort{i}" for i in range(40_000))
    texts = [(1, "one  two\tthree"), (2, "one two three"), (3, None), (4, ""), (5, " \n "), (6, long), (6, long), (None, "no id"), (None, None)]
    return spark.createDataFrame([(i, t, None if i == 4 else "en", None, "x", "y", 7, "z") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_exact_groups(odd, empty):
    found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_groups(odd).collect()}
    assert (1, 1, 2, True) in found and (2, 1, 2, False) in found
    assert {(3, 3, 3, True), (4, 3, 3, False), (None, 3, 3, False)} <= found
    assert (5, 5, 1, True) in found and (6, 6, 2, True) in found and (None, None, 1, True) in found
    assert rows(exact_dedup.exact_groups(empty)) == []


def test_exact_groups_of_one_text(spark):
    copies = spark.range(3_000).select(F.col("id").alias("doc_id"), F.lit("the same").alias("text"))
    found = exact_dedup.exact_groups(copies)
    assert found.select("keep_id", "group_size").distinct().collect() == [(0, 3_000)]
    assert found.where("kept").count() == 1


def test_lines_come_and_go(spark):
    shared = "a line that several documents have"
    make = lambda ids: spark.createDataFrame([(i, f"{shared}\nonly document {i} has this line") for i in ids], "doc_id long, text string")
    state = lambda index: (rows(index.counts.select("line", "n_docs", "last_doc")), rows(index.references.select("line", "doc_id")))
    first = line_dedup.LineIndex.of(make([1, 2]), shards=3)
    both = first.insert(make([3, 4]))
    assert state(both) == state(line_dedup.LineIndex.of(make([1, 2, 3, 4]), shards=3))
    assert state(both.delete(make([3, 4]))) == state(first)
    left = both.delete(make([4, 1]))
    assert state(left) == state(line_dedup.LineIndex.of(make([2, 3]), shards=3))
    again = left.insert(make([1, 4]))
    assert state(again) == state(both)
    kept = line_dedup.drop_repeated_lines(make([1, 2, 3, 4]), again)
    assert {r.doc_id for r in kept.collect() if shared in r.text} == {4}


def test_repeated_lines(odd, empty):
    found = line_dedup.drop_repeated_lines(odd, line_dedup.LineIndex.of(odd, min_chars=1), 2)
    assert found.columns == [*odd.columns, "n_lines", "n_dropped"] and found.count() == odd.count()
    assert {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect() if r.doc_id in (3, 4, 5)} == {
        (3, "", 1, 0),
        (4, "", 1, 0),
        (5, " \n ", 2, 0),
    }
    assert rows(line_dedup.drop_repeated_lines(empty, line_dedup.LineIndex.of(empty))) == []


def test_cuckoo_filter():
    keys = np.random.default_rng(3).integers(1, 2**62, 20_000).astype(np.uint64)
    made = CuckooFilter.from_bytes(CuckooFilter.of(keys).to_bytes())
    assert made.contains(keys).all() and made.contains(keys + np.uint64(1)).mean() < 0.01
    made.remove(keys[:5_000])
    assert made.contains(keys[5_000:]).all() and made.contains(keys[:5_000]).mean() < 0.01


def test_near_groups(odd, empty, spark):
    found = {(r.doc_id, r.class_id, r.kept) for r in near_dedup.near_groups(odd).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 3, True), (4, 3, False), (5, 3, False), (6, 6, True), (None, None, True)} == found
    assert rows(near_dedup.near_groups(empty)) == []


def test_near_groups_of_many_edited_copies(spark):
    words = [f"w{i}" for i in range(200)]
    edit = lambda i: " ".join(words[: i % 200] + [f"new{i}"] + words[i % 200 + 1 :])
    texts = spark.createDataFrame([(i, edit(i)) for i in range(600)] + [(900, "quite another text than all of these")], "doc_id long, text string")
    found = near_dedup.near_groups(texts)
    assert found.groupBy("class_id").count().where("count > 1").collect() == [(0, 600)]


def test_near_groups_of_copies_of_edited_copies(spark):
    chance, texts = np.random.default_rng(5), []
    for i in range(400):
        words, places = [f"w{k}" for k in range(300)], chance.permutation(60) * 5
        for part in (places[:4], places[4:10])[: 1 + (i % 8 == 0)]:  # the second copy is unlike the original
            for k in part:
                words[k] = f"new{i}_{k}"
            texts.append((len(texts), " ".join(words)))
    texts.append((900, " ".join(f"w{k}" for k in range(300))))
    found = near_dedup.near_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert rows(found.groupBy("class_id").count()) == [(0, 451)]


def test_near_groups_of_texts_that_repeat_a_passage(spark):
    texts = []
    for i in range(0, 60, 2):
        words = [f"w{i}_{k}" for k in range(300)]
        often, more = (" ".join(words + words[:60] * n) for n in (1_000, 1_100))
        texts += [(i, " ".join(words)), (i + 1, often), (i + 101, more)]
    found = near_dedup.near_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    expected = [(i, i) for i in range(60)] + [(i + 100, i) for i in range(1, 60, 2)]
    assert rows(found.select("doc_id", "class_id")) == sorted(expected, key=str)


def test_signatures_estimate_weighted_similarity():
    shared, own, other = (np.arange(a, b, dtype=np.uint64) * np.uint64(7919) for a, b in ((1, 61), (100, 120), (200, 220)))
    sets = [np.r_[shared, own], np.r_[shared, other], np.empty(0, np.uint64)]
    made = near_dedup.signatures(sets, [np.ones(len(s)) for s in sets], 4_000)
    assert abs((made[0] == made[1]).mean() - 0.6) < 0.03 and not made[2].any()
    heavy = [np.where(np.isin(s, shared), 9.0, 1.0) for s in sets]
    made = near_dedup.signatures(sets, heavy, 4_000)
    assert abs((made[0] == made[1]).mean() - 540 / 580) < 0.03


def test_connected_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51)], "a long, b long")
    assert rows(connected(links).groupBy("class_id").count()) == [(0, 41), (50, 2)]


def test_mix(odd, empty):
    levels = [F.col("lang"), F.col("source")]
    found = mixing.mix(odd, levels, {}, share=1.0, epochs=1)
    assert found.columns == [*odd.columns, "epoch"]
    assert {r.doc_id for r in found.collect()} >= {1, 2, 6}
    assert rows(mixing.mix(empty, levels, {})) == []


def test_leaf_budgets():
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "x"): 100.0}
    assert mixing.leaf_budgets(80, supply, {}) == {("a", "x"): 10, ("a", "y"): 30, ("b", "x"): 40}
    assert mixing.leaf_budgets(200, supply, {}) == {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}
    assert mixing.leaf_budgets(80, supply, {("a",): 3.0, ("b",): 1.0})[("b", "x")] == 20
    assert sum(mixing.leaf_budgets(999, supply, {}).values()) == 210


def test_language(odd, empty, spark):
    model = language_id.train(odd)
    found = {(r.doc_id, r.lang_pred) for r in language_id.identify(odd, model).collect()}
    assert {(1, "en"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (None, "und")} <= found
    assert language_id.train(empty).languages == []
    assert {r.lang_pred for r in language_id.identify(odd, language_id.train(empty)).collect()} == {"und"}
    assert rows(language_id.identify(empty, model)) == []


def test_quality(odd, empty, spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 7), (6, 1), (None, 1)], "doc_id long, quality int")
    model = quality.train(odd, labels)
    found = quality.score(odd, model)
    assert sorted(found.columns) == sorted(odd.columns) and all(0 <= r.score <= 1 for r in found.collect())
    assert rows(quality.score(empty, model)) == []
    untaught = quality.train(odd, labels.where("false"))
    assert {r.score for r in quality.score(odd, untaught).collect()} == {0.5}


def test_attention_gradients():
    chance = np.random.default_rng(5)
    features = chance.normal(size=(9, quality.FEATURES)).astype(np.float32)
    starts, labels = np.array([0, 4, 5]), np.array([1.0, 0.0, 1.0])
    model = quality._fit([features[:4], features[4:5], features[5:]], labels, turns=1)

    def loss():
        p = model.score(features, starts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes = model.gradients(features, starts, labels)
    for name, at in (("encode", (3, 2)), ("attend", (1, 1)), ("gate", (2, 0)), ("focus", (4,)), ("out", (5,))):
        layer, step = model.layers[name], 1e-5
        layer[at] += step
        above = loss()
        layer[at] -= 2 * step
        assert (above - loss()) / (2 * step) == pytest.approx(slopes[name][at], abs=1e-6)
        layer[at] += step


def test_likeness(odd, empty):
    target = F.col("doc_id") == 1
    found = lm_scoring.score(odd, target).collect()
    assert {(r.n_words, r.score) for r in found if r.doc_id in (3, 4, 5)} == {(0, 0.0)} and len(found) == 9
    assert rows(lm_scoring.score(empty, target)) == []


def test_likeness_counts_every_ngram(spark):
    chance = np.random.default_rng(3)
    texts = [[f"w{int(k)}" for k in chance.integers(0, 90_000, 300) ** 2 // 90_000] for _ in range(1_500)]
    texts = [t + texts[i // 2][:40] for i, t in enumerate(texts)]
    grams = lambda t: Counter(tuple((["", ""] + t)[i - n : i]) for i in range(2, len(t) + 3) for n in (1, 2, 3) if i >= n)
    own = [grams(t) for t in texts]
    models = [Counter(), Counter()]
    for i, found in enumerate(own):
        models[1].update(found)
        if i % 3 == 0:
            models[0].update(found)
    distinct = len({w for t in texts for w in t})
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.score(frame, F.col("doc_id") % 3 == 0).collect()}
    assert len(found) == len(texts) and distinct > 1 << 16
    for i in range(0, 1_500, 50):
        for model, loss, learned in ((0, found[i].target_loss, i % 3 == 0), (1, found[i].background_loss, True)):
            count = lambda *gram: models[model][gram] - learned * own[i][gram]
            total = sum(len(t) for k, t in enumerate(texts) if k != i and (model or k % 3 == 0))
            expected = 0.0
            for a, b, c in zip(["", "", *texts[i]], ["", *texts[i]], texts[i]):
                triple, pair = count(a, b, c) / max(count(a, b), 1), count(b, c) / max(count(b), 1)
                expected -= np.log(0.2 * (count(c) + 1) / (total + distinct + 1) + 0.4 * pair + 0.4 * triple)
            assert abs(loss - expected / len(texts[i])) < 1e-9


def test_tokens(odd, empty):
    model = queries.piece_model()
    encoded = sentence_pieces.encode_texts(odd, model)
    assert encoded.columns == [*odd.columns, "token_ids"]
    library = SentencePieceProcessor(model_proto=model)
    assert all(r.token_ids == library.encode(r.text or "") for r in encoded.collect())
    decoded = sentence_pieces.decode_ids(encoded.withColumnRenamed("text", "was"), model)
    assert all(r.text == (r.was or "") for r in decoded.collect())
    assert rows(sentence_pieces.token_digests(empty, model)) == []


def test_licenses(spark, odd):
    texts = odd.select("doc_id", "text").union(spark.createDataFrame([(20, "intro\nReleased under the MIT License.\n"), (21, "released into the wild")], "doc_id long, text string"))
    model = licenses.train(texts)
    found = licenses.find_licenses(texts, model)
    assert [(r.doc_id, r.line_no, r.family) for r in found.collect()] == [(20, 1, "MIT")]
    assert rows(licenses.find_licenses(texts.where("false"), model)) == []


def test_wrapped_licenses(spark):
    texts = [
        "tool\n\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation.",
        "Distributed under the\nMIT License.\nReleased under the MIT License.",
        " * Licensed under the Apache\n * License, Version 2.0 (the License);",
        "Released under the\n \nMIT License.",
        "we walked under the bridge and used the mit of the license office",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ordinary = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    found = licenses.find_licenses(frame, licenses.train(ordinary))
    assert rows(found.select("doc_id", "line_no", "family")) == [(0, 2, "GPL"), (1, 0, "MIT"), (1, 2, "MIT"), (2, 0, "Apache"), (3, 2, "MIT")]


def test_sampled_lines_are_different(spark):
    lines = spark.range(40).selectExpr("concat('line ', id) AS text").orderBy(F.xxhash64("text"))
    first, *others = [r.text for r in lines.collect()]
    texts = spark.createDataFrame([("\n".join([first] * 500 + others),)], "text string")
    assert {r.paragraph for r in licenses.sampled_lines(texts, 10).collect()} == {first, *others[:9]}


def test_top_products(spark):
    chance = np.random.default_rng(8)
    vectors = {i: [float(x) for x in chance.integers(-3, 4, 6) / 256] for i in range(400)}
    table = [(i, v, 0) for i, v in vectors.items()]
    table += [(900, None, 0), (901, [1.0, None], 0), (902, [float("nan")] * 6, 0), (903, [float("inf")] * 6, 0), (904, [0.5, 0.5], 0), (None, [0.1] * 6, 0)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, score int")
    found = vector_search.top_products(vector_search.quantised(frame), F.col("vec_id") % 8 == 0, shard_rows=30)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = {
        (q, rank, i, -score)
        for q in whole
        if q % 8 == 0
        for rank, (score, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5], 1)
    }
    assert set(map(tuple, found.collect())) == expected
    assert rows(vector_search.top_products(vector_search.quantised(frame.where("false")), F.lit(True))) == []
