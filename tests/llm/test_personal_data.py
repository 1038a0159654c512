"""Personal data in whole tables and in single texts. All names and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from loomstar.llm import personal_data, queries
from loomstar.llm.char_tagger import Tagger

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, match: str) -> bool:
    number = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return 16 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 8 <= len(number) <= 15


def plain_spans(text: str) -> list[tuple]:
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if holds(kind, m.group())]


@pytest.fixture(scope="module")
def tagger(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return personal_data.train(spark.read.parquet(f"{folder}/documents.parquet"))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_spans_of_whole_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.personal_spans(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        base = plain_spans(texts[row.doc_id])
        line = [":".join(map(str, span)) for span in base]
        assert row.base_sha256 == hashlib.sha256(",".join(line).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in base) for k in PATTERNS]
        assert set(line) <= set(row.spans.split(",")) or not line
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in found) > 20


def test_patterns_on_random_text():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices("a1.@+- (5%é", k=draw.randint(0, 40)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text
    numbers = ["".join(draw.choices("0123456789 -", weights=[5] * 10 + [2, 2], k=40)) for _ in range(5_000)]
    assert all(personal_data.pattern_spans(text) == plain_spans(text) for text in numbers)


def test_patterns_take_long_runs():
    for text in ("9" * 300_000, "a" * 300_000, "@" * 300_000, "a@b" * 100_000, "+1" + "(" * 300_000, "1." * 150_000):
        personal_data.pattern_spans(text)


def test_tagger_finds_unusual_writings(tagger):
    """Most invented pieces that no pattern finds, at any place of a long text, and few that only look alike."""
    draw = random.Random(99)
    caught, false = [], []
    for _ in range(400):
        kind, piece = personal_data.written(draw)
        before = " ".join(["and so they said"] * draw.randint(0, 40))
        text = f"{before} {piece} was what we wrote down."
        if personal_data.pattern_spans(text):
            continue
        tags = next(personal_data.tagged([text], tagger))
        spans = personal_data.added_spans(text, tags, [])
        hit = any(k == kind and abs(s - len(before) - 1) <= 2 for k, s, _ in spans)
        (caught if kind else false).append(hit if kind else bool(spans))
    assert np.mean(caught) > 0.6
    assert np.mean(false) < 0.05


def test_odd_texts(spark, tagger):
    long = "word " * 60_000 + "write to ann@example.org"
    rows = [(1, None), (2, ""), (3, "ann@example.org"), (3, "ann@example.org"), (None, "call +49 30 5550 1234"), (4, long), (5, "\U0001f600 10.0.0.1")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, spans string, start int")
    found = [(r.doc_id, [tuple(s) for s in r.base]) for r in personal_data.find_personal_data(table, tagger).collect()]
    assert found == [
        (1, []), (2, []), (3, [("email", 0, 15)]), (3, [("email", 0, 15)]), (None, [("phone", 5, 21)]),
        (4, [("email", len(long) - 15, len(long))]), (5, [("ip", 2, 10)]),
    ]
    untaught = personal_data.train(table.where("false"), steps=2)
    assert personal_data.find_personal_data(table.where("false"), untaught).collect() == []


def test_slopes_match_differences():
    draw = np.random.default_rng(1)
    tagger = Tagger(5, hidden=3, features=2)
    kinds, tags = draw.integers(0, 100, (7, 4)), draw.integers(0, 5, (7, 4))
    _, slopes = tagger.slopes(kinds, tags)
    for name, at in {"moves": (1, 2), "out": (3, 4), "cell": (1, 5, 2), "look": (0, kinds[0, 0])}.items():
        part = tagger.parts[name]
        value, losses = part[at], []
        for step in (0.01, -0.01):
            part[at] = value + step
            losses.append(tagger.slopes(kinds, tags)[0])
        part[at] = value
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(slopes[name][at], rel=0.05, abs=1e-3)
