"""The jobs over whole tables, held against plain Python on the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from loomstar.llm import queries
from loomstar.llm.tables import stored


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(rows) -> dict:
    found = {r.doc_id: r for r in rows.collect()}
    assert len(found) == rows.count()
    return found


def test_repeated_lines(spark, folder, texts):
    blanks, lower = " \t\n\v\f\r", str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(blanks).translate(lower)
    holders = defaultdict(set)
    for doc_id, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    found = by_id(queries.repeated_lines(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders[key(x)]) < 3 or doc_id == max(holders[key(x)])]
        row = found[doc_id]
        assert (row.n_lines, row.n_dropped) == (len(lines), len(lines) - len(stay))
        assert row.kept_sha256 == sha("\n".join(stay))
    assert sum(r.n_dropped for r in found.values()) > 0


def test_exact_duplicates(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    found = by_id(queries.exact_duplicates(spark, folder))
    assert found.keys() == texts.keys()
    for text, ids in groups.items():
        for doc_id in ids:
            row = found[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (min(ids), len(ids), doc_id == min(ids))
            assert row.text_sha256 == sha(text)
    assert max(map(len, groups.values())) > 1


def test_token_ids(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_proto=queries.piece_model())
    found = by_id(queries.token_ids(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, row = model.encode(text or ""), found[doc_id]
        assert (row.n_tokens, row.ids_sha256) == (len(ids), sha(",".join(map(str, ids))))
        assert row.decoded_sha256 == sha(model.decode(ids))


def test_nearest_vectors(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    whole = {
        r.vec_id: np.floor(256 * np.array(r.embedding, np.float64)).astype(np.int64)
        for r in rows
        if r.embedding is not None and None not in r.embedding and np.isfinite(r.embedding).all()
    }
    expected = set()
    for query, vector in whole.items():
        if query % 50 == 0:
            best = sorted((-int(vector @ v), i) for i, v in whole.items() if i != query)[:5]
            expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = [tuple(r) for r in queries.nearest_vectors(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def word_sets(texts) -> dict[int, frozenset]:
    """Five-word runs of each text, each with the number of times it came before."""
    found = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        times = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
        found[doc_id] = frozenset((run, n) for run, most in times.items() for n in range(most))
    return found


def test_near_duplicates(spark, folder, texts):
    sets = word_sets(texts)
    holders = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            holders[shingle].append(doc_id)
    near = {doc_id: doc_id for doc_id in sets}

    def top(doc_id):
        while near[doc_id] != doc_id:
            doc_id = near[doc_id]
        return doc_id

    pairs = {(ids[0], i) for ids in holders.values() for i in ids[1:]} | {
        (a, b) for ids in holders.values() if len(ids) < 60 for a in ids for b in ids if a < b
    }
    for a, b in pairs:
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            first, second = sorted((top(a), top(b)))
            near[second] = first
    found = by_id(queries.near_duplicates(spark, folder))
    wrong = [i for i in sets if found[i].class_id != top(i)]
    assert found.keys() == sets.keys() and len(wrong) <= 0.002 * len(sets)
    assert sum(not r.kept for r in found.values()) > 20


def test_document_quality(spark, folder):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = by_id(queries.document_quality(spark, folder))
    apart = [r for i, r in found.items() if r.held_out and labels.get(i) is not None]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert np.mean([r.predicted == labels[r.doc_id] for r in apart]) > 0.93


def test_document_language(spark, folder):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = by_id(queries.document_language(spark, folder))
    apart = [r for r in found.values() if r.held_out and langs[r.doc_id] and r.lang_pred != "und"]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())
    assert np.mean([r.lang_pred == langs[r.doc_id] for r in apart]) > 0.97


def test_license_notices(spark, folder, texts):
    pattern = re.compile(r"GNU General|MIT License|CC BY-NC|Apache License")
    expected = {
        (doc_id, number)
        for doc_id, text in texts.items()
        for number, line in enumerate((text or "").split("\n"))
        if pattern.search(line)
    }
    found = stored(queries.license_notices(spark, folder), "found").collect()
    assert {(r.doc_id, r.line_no) for r in found} == expected


def test_corpus_likeness(spark, folder):
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = by_id(queries.corpus_likeness(spark, folder))
    means = [np.mean([r.score for i, r in found.items() if good.get(i) == q and r.n_words]) for q in (0, 1)]
    assert means[1] < means[0]


def test_source_mix(spark, folder, texts):
    rows = queries.source_mix(spark, folder).collect()
    words = {doc_id: len((text or "").split()) for doc_id, text in texts.items()}
    total = sum(words[r.doc_id] for r in rows)
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)
    assert abs(total / (0.5 * sum(words.values())) - 1) < 0.1
    crawl = sum(words[r.doc_id] for r in rows if r.source == "src0")
    assert abs(crawl / total - 0.25) < 0.05
