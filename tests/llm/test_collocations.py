"""Phrases of whole tables and of small ones, held against counting in plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from loomstar.llm import queries
from loomstar.llm.collocations import collocations

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows, least=30, top=2000) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER_TO_LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i : i + size]
            for p, b in often.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * b >= 80 * f[p[i : i + size]]
        }
        scored = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_phrases_of_whole_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()
    expected = counted(texts)
    assert sorted(map(tuple, queries.phrases(spark, folder).collect())) == expected
    assert len(expected) > 100


def test_odd_texts(spark):
    rows = [
        ("en", "New York City, new  york\tcity! new york"), ("en", "NEW YORK CITY\nnew\nyork"), (None, "a a a a a a"),
        (None, None), ("en", ""), ("en", " . ,, "), ("de", "Ä ä Ä ä"), ("de", "x"), ("en", "new york city"), ("en", "new york city"),
        ("fr", " ".join(["long", "text"] * 20_000)),
    ]
    table = spark.createDataFrame([(*r, "w", 1, "b", 0) for r in rows], "lang string, text string, w1 string, n int, words string, pair int")
    found = sorted(map(tuple, collocations(table, least=2, top=3).collect()))
    assert found == counted(rows, least=2, top=3)
    assert "new york city" in {r[2] for r in found}
    assert collocations(table.where("false")).collect() == []
