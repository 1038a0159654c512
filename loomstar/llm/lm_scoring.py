"""Documents scored by the difference of two language models.

A target model learns from chosen texts, a background model from all texts. Both count
all single words, pairs and triples and smooth them alike, so the difference between
their losses per word says how much more a text resembles the target than the corpus.

The counts are exact and never in one place. Texts are taken in parts; each part sends its
distinct n-grams to the shards they belong to, which add them up and answer with the
counts in the whole corpus. A frequent n-gram is one entry per part. N-grams travel as hashes
that are just long enough for the corpus, sorted, as packed differences. Words and pairs go
first and triples after them, so that no more than one of these sets takes up disk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.near_dedup import _mix, word_hashes
from loomstar.llm.tables import brief_shuffles, partitions, stored

SHARES = (0.2, 0.4, 0.4)
"""Part of single words, pairs and triples in a word's probability."""
PART = 1_200_000
"""Words of a part, unless a single text has more. Larger parts send a repeated n-gram less often, and take more memory."""
SHARD = 1_000_000
"""Words of the corpus for each shard of the n-grams."""
SPARE_BITS = 20
"""Bits of a hash beyond those that number all n-grams: one in a million shares its hash with another."""
TURNS = (slice(0, 2), slice(2, 3))
"""Columns of n-grams that are counted together: words with pairs, then triples."""
START = np.int64(0x5BD1E995)
"""Stands twice before each text."""


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 as compressed bytes: first all lowest bytes, then all next ones."""
    planes = values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return np.int64(len(values)).tobytes() + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _loose(data: bytes) -> np.ndarray:
    """The numbers that `_packed` took."""
    size = int(np.frombuffer(data, np.int64, 1)[0])
    planes = np.frombuffer(pa.decompress(data[8:], 8 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.uint64).ravel()


def _ngrams(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the n-grams that end at each place, the text of each place, and which are words.

    Columns are single words, pairs and triples. Each text has two more places, for its start;
    n-grams that would begin before it are 0.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes + 2)
    begins = np.cumsum(sizes + 2) - sizes - 2
    real = np.ones(len(owner), bool)
    real[begins] = real[begins + 1] = False
    code = np.full(len(owner), START, np.int64)
    code[real] = words
    grams = np.zeros((len(owner), 3), np.uint64)
    grams[:, 0] = _mix(code.view(np.uint64) + np.uint64(1))
    for n in (1, 2):
        grams[1:, n] = _mix(grams[:-1, n - 1] * np.uint64(31) + grams[1:, 0] + np.uint64(n))
    grams[begins] = 0
    grams[begins + 1, 2] = 0
    return grams, owner, real


def _losses(places: np.ndarray, owner: np.ndarray, real: np.ndarray, chosen: np.ndarray, counts: np.ndarray, totals: list, distinct: int) -> np.ndarray:
    """Mean loss per word in nats under both models, for each text; 0 without words.

    `places` tells equal n-grams of a column by equal numbers. `counts` says how often each occurs, and is changed.
    What a text itself added to the counts is taken off again: always from the background
    model, and from the target model if the text was `chosen` for it.
    """
    size = np.bincount(owner[real], minlength=len(chosen))
    for n in range(3):
        both = owner << 32 | places[:, n]
        order = np.argsort(both)
        both = both[order]
        runs = np.flatnonzero(np.r_[True, both[1:] != both[:-1]])
        times = np.diff(np.r_[runs, len(order)])
        own = np.empty(len(order), np.int64)
        own[order] = np.repeat(times, times)
        counts[0, :, n] -= own * chosen[owner]
        counts[1, :, n] -= own
    at, found = np.flatnonzero(real), np.zeros((len(chosen), 2))
    for model, learned in ((0, chosen), (1, np.ones(len(chosen), bool))):
        left = counts[model]
        total = totals[model] - (size * learned)[owner[at]]
        single = (left[at, 0] + 1) / (total + distinct + 1)
        pair = left[at, 1] / np.maximum(left[at - 1, 0], 1)
        triple = left[at, 2] / np.maximum(left[at - 1, 1], 1)
        chance = SHARES[0] * single + SHARES[1] * pair + SHARES[2] * triple
        found[:, model] = np.bincount(owner[at], weights=-np.log(chance), minlength=len(chosen))
    return found / np.maximum(size, 1)[:, None]


def _parts(texts: DataFrame) -> DataFrame:
    """Texts packed into parts: doc_ids, places of the chosen ones, sizes and words, the latter as bytes."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.diff(batch["words"].offsets.to_numpy())
            group = (np.cumsum(sizes) - sizes) // PART
            cuts = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(sizes)] if len(sizes) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                rows = batch.slice(a, b - a)
                ids, chosen = rows["doc_id"], np.flatnonzero(rows["chosen"].to_numpy(zero_copy_only=False))
                known, word, times = np.unique(
                    rows["words"].flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True
                )
                order = np.argsort(-times, kind="stable")  # frequent words get low numbers, which pack well
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([made], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    "chosen": pa.array([chosen], pa.list_(pa.int32())),
                    "sizes": pa.array([sizes[a:b]], pa.list_(pa.int32())),
                    "known": pa.array([known[order].astype(np.int64).tobytes()]),
                    "words": pa.array([_packed(np.argsort(order)[word])]),
                    "n_words": pa.array([int(sizes[a:b].sum())], pa.int64()),
                    "n_chosen": pa.array([int(sizes[a:b][chosen].sum())], pa.int64()),
                })
                made += 1

    schema = f"part long, doc_ids array<{id_type}>, chosen array<int>, sizes array<int>, known binary, words binary, n_words long, n_chosen long"
    return texts.mapInArrow(pack, schema)


def _marked(parts: DataFrame, target: DataFrame) -> DataFrame:
    """Parts with the places of the texts whose doc_id is in `target`. Only ids are moved to find them."""
    texts = parts.select("part", F.posexplode(F.arrays_zip(F.col("doc_ids").alias("doc_id"), F.col("sizes").alias("size"))).alias("place", "text"))
    found = texts.select("part", "place", "text.*").join(target.select("doc_id"), "doc_id", "left_semi")
    places = found.groupBy("part").agg(F.collect_list("place").alias("chosen"), F.sum("size").alias("n_chosen"))
    # Stored, so that Spark knows its size and need not shuffle the parts to join a small table.
    return parts.drop("chosen", "n_chosen").join(stored(places, "chosen_texts"), "part", "left")


def _unpacked(row) -> tuple:
    """n-grams, texts and words of a part, and which texts were chosen."""
    sizes = np.asarray(row["sizes"], np.int64)
    words = np.frombuffer(row["known"], np.int64)[_loose(row["words"]).astype(np.int64)]
    chosen = np.zeros(len(sizes), bool)
    if row["chosen"] is not None:
        chosen[np.asarray(row["chosen"], np.int64)] = True
    return *_ngrams(words, sizes), chosen


def _known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for known in batch["known"].to_pylist():
            yield pa.RecordBatch.from_pydict({"word": np.frombuffer(known, np.int64)})


def _sharded(grams: np.ndarray, shards: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams ordered by shard, where each shard begins, and the place of each n-gram.

    An n-gram is the first `bits` of its hash. Every shard takes an equal range of them and
    numbers its n-grams from the range's begin.
    """
    known, place = np.unique(grams >> np.uint64(64 - bits), return_inverse=True)
    width = np.uint64((1 << bits) // shards + 1)
    begins = np.searchsorted(known // width, np.arange(shards + 1).astype(np.uint64))
    return known % width, begins, place.reshape(grams.shape)


def _counted(parts: DataFrame, turn: int, shards: int, bits: int) -> DataFrame:
    """For each part and shard, how often the part's n-grams of this turn occur in all texts.

    Columns are turn, shard, part, target and background; the counts are in the order of `_sharded`.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                grams, owner, _, chosen = _unpacked(row)
                known, begins, place = _sharded(grams[:, TURNS[turn]], shards, bits)
                times = np.bincount(place.ravel(), minlength=len(known))
                learned = np.bincount(place[chosen[owner]].ravel(), minlength=len(known))
                filled = np.flatnonzero(np.diff(begins))
                cells = [slice(begins[i], begins[i + 1]) for i in filled]
                yield pd.DataFrame({
                    "shard": filled,
                    "part": row["part"],
                    "grams": [_packed(np.diff(known[cell], prepend=np.uint64(0))) for cell in cells],
                    "target": [_packed(learned[cell]) for cell in cells],
                    "background": [_packed(times[cell]) for cell in cells],
                })

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        cells = [np.cumsum(_loose(cell)) for cell in rows["grams"]]
        known, place = np.unique(np.concatenate(cells), return_inverse=True)
        ends = np.cumsum([len(cell) for cell in cells])[:-1]
        found = {"turn": turn, "shard": rows["shard"], "part": rows["part"]}
        for name in ("target", "background"):
            counts = np.zeros(len(known), np.int64)
            np.add.at(counts, place, np.concatenate([_loose(cell) for cell in rows[name]]).astype(np.int64))
            found[name] = [_packed(cell) for cell in np.split(counts[place], ends)]
        return pd.DataFrame(found)

    sent = parts.select("part", "chosen", "sizes", "known", "words").mapInPandas(
        send, "shard int, part long, grams binary, target binary, background binary"
    )
    return sent.groupBy("shard").applyInPandas(add, "turn int, shard int, part long, target binary, background binary")


def score(documents: DataFrame, target: F.Column | DataFrame) -> DataFrame:
    """Per row: doc_id, n_words, target_loss, background_loss and their difference, score.

    The target model learns from the documents where `target` is true or, if it is a table, from
    those whose doc_id it holds. A low score marks a text that is closer to the target than to the
    corpus. Texts without words have losses and score 0. No text is held against what was learned
    from itself.
    """
    spark, listed = documents.sparkSession, isinstance(target, DataFrame)
    chosen = F.lit(False) if listed else F.coalesce(target, F.lit(False))
    texts = documents.select("doc_id", chosen.alias("chosen"), word_hashes().alias("words"))
    with brief_shuffles(spark):
        parts = stored(_parts(texts), "text_parts")
        if listed:
            parts = _marked(parts, target)
        n_chosen, n_words = parts.agg(F.sum("n_chosen"), F.sum("n_words")).first()
        totals = [n_chosen or 0, n_words or 0]
        shards = [max(partitions(spark), -(-totals[1] * (turn.stop - turn.start) // (3 * SHARD))) for turn in TURNS]
        bits = min(64, SPARE_BITS + (3 * totals[1] + 1).bit_length())
        vocabulary = parts.select("known").mapInArrow(_known_words, "word long").distinct().count()
        first, second = (stored(_counted(parts, turn, shards[turn], bits), "ngram_counts") for turn in range(len(TURNS)))

    def judge(own: pa.Table, counted: pa.Table) -> pa.Table:
        row = {name: own[name][0].as_py() for name in ("chosen", "sizes", "known", "words")}
        grams, owner, real, chosen = _unpacked(row)
        places, counts = np.zeros(grams.shape, np.int64), np.zeros((2, *grams.shape), np.int64)
        counted = counted.sort_by([("turn", "ascending"), ("shard", "ascending")])
        for turn, columns in enumerate(TURNS):
            places[:, columns] = _sharded(grams[:, columns], shards[turn], bits)[2]
            answers = counted.filter(pc.equal(counted["turn"], turn))
            for model, name in enumerate(("target", "background")):
                found = np.concatenate([_loose(cell) for cell in answers[name].to_pylist()]).astype(np.int64)
                counts[model][:, columns] = found[places[:, columns]]
        found = _losses(places, owner, real, chosen, counts, totals, vocabulary)
        ids = own["doc_ids"].combine_chunks().flatten()
        return pa.table({
            "doc_id": ids, "n_words": np.asarray(row["sizes"], np.int64), "target_loss": found[:, 0], "background_loss": found[:, 1]
        })

    id_type = documents.schema["doc_id"].dataType.simpleString()
    judged = parts.groupBy("part").cogroup(first.union(second).groupBy("part")).applyInArrow(
        judge, f"doc_id {id_type}, n_words long, target_loss double, background_loss double"
    )
    return judged.withColumn("score", F.col("target_loss") - F.col("background_loss"))
