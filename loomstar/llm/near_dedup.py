"""Near duplicates by ProbMinHash signatures, banding and verification.

A shingle weighs as much as it occurs in a text. It arrives at the registers of its signature again and
again, as a Poisson process whose rate is the shingle's weight; a register keeps the
shingle that came first. Two texts then agree in a register with the probability Jaccard
similarity of their weighted shingles, which is never below the weighted Jaccard similarity
(sum of the lesser weights by sum of the greater ones) that pairs are verified by. A shingle stops as soon as its next arrival comes
later than the latest first arrival, so long texts cost little more than one arrival each.

Texts that agree in a whole band of registers share a bucket. In each bucket all texts
are compared with a few leaders, whose class most copies join. Then all pairs that are not
in one class are compared.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.llm.components import connected
from loomstar.llm.tables import stored

WORDS = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
LEADERS = (1, 3)
"""Texts of each bucket that all its others are compared with, turn by turn."""
BLOCK = 1_500
"""Texts of a block, of which two meet in a task; bounds its memory."""
CHUNK = 400_000
"""Words whose signatures are made at once in a task; bounds its memory."""


def word_hashes(text: str = "text") -> F.Column:
    """64-bit hashes of the lower-cased words of a text, in order; null has none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Hash of each run of `size` words; a shorter text is one shingle."""
    if not len(words):
        return np.empty(0, np.uint64)
    words = np.asarray(words).astype(np.int64).view(np.uint64)
    size = min(size, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        runs = _mix(runs * np.uint64(31) + words[i : i + len(runs)])
    return runs


def signatures(sets: list[np.ndarray], weights: list[np.ndarray], registers: int) -> np.ndarray:
    """First-arriving shingle in every register of each set; 0 throughout for an empty set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    first = np.full(len(sets) * registers, np.inf)
    winner = np.zeros(len(sets) * registers, np.uint64)
    if len(owner):
        items, rate = np.concatenate(sets), np.concatenate(weights)
        time, turn, latest = np.zeros(len(items)), np.uint64(0), np.zeros(len(sets))
        while len(items):
            turn += np.uint64(1)
            drawn = _mix(items + turn * np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate
            place = owner * registers + (_mix(drawn) % np.uint64(registers)).astype(np.int64)
            np.minimum.at(first, place, time)
            won = time == first[place]
            winner[place[won]] = items[won]
            still = np.flatnonzero(np.bincount(owner))
            latest[still] = first.reshape(-1, registers)[still].max(axis=1)
            going = time <= latest[owner]
            items, rate, time, owner = items[going], rate[going], time[going], owner[going]
    return winner.reshape(-1, registers)


def _bands(signature: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band and text."""
    parts = signature.reshape(len(signature), bands, -1)
    found = np.zeros(parts.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
    for i in range(parts.shape[2]):
        found = _mix(found * np.uint64(31) + parts[:, :, i])
    return found.view(np.int64)


def sketches(documents: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per row: doc_id, a digest of its words and a bucket for each band.

    A text without words has no buckets.
    """

    @F.pandas_udf("content binary, buckets array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        digests = [hashlib.blake2b(w.tobytes(), digest_size=16).digest() for w in texts]
        buckets: list = []
        sizes = np.cumsum([len(w) for w in texts]) // CHUNK
        for _, part in texts.groupby(sizes):
            sets, times = zip(*(np.unique(shingles(w), return_counts=True) for w in part))
            made = signatures(list(sets), list(times), bands * rows)
            buckets += [b if len(w) else [] for b, w in zip(_bands(made, bands), part)]
        return pd.DataFrame({"content": digests, "buckets": buckets})

    made = documents.select("doc_id", sketch(word_hashes()).alias("s"))
    return made.select("doc_id", "s.content", "s.buckets")


def occurrences(words: np.ndarray) -> np.ndarray:
    """Distinct hashes of a text's shingles, each with the number of times it came before.

    The plain similarity of two such sets is the weighted similarity of the texts.
    """
    runs, times = np.unique(shingles(words), return_counts=True)
    earlier = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return _mix(np.repeat(runs, times) + earlier.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def shingle_sets(documents: DataFrame) -> DataFrame:
    """Per row: doc_id and its shingles' occurrences, as 32-bit hashes to halve what is moved."""

    @F.pandas_udf("array<int>")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(lambda w: np.unique(occurrences(w).astype(np.uint32)).view(np.int32))

    return documents.select("doc_id", distinct(word_hashes()).alias("shingles"))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of text_id and leader whose sets of shingles are similar enough."""
    own = sets.select(F.col("doc_id").alias("text_id"), F.col("shingles").alias("own"))
    led = sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("led"))
    common = F.size(F.array_intersect("own", "led"))
    return (
        pairs.join(own, "text_id")
        .join(led, "leader")
        .where(common >= similarity * (F.size("own") + F.size("led") - common))
        .drop("own", "led")
    )


def _block_links(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all similar texts of each bucket which are not in one class.

    Blocks of a bucket meet in pairs. Comparisons stay inside a task, which returns no more
    links than it has texts.
    """
    ends = members.groupBy("bucket").agg(F.floor((F.max("place") - 1) / BLOCK).alias("end"))
    block = F.floor((F.col("place") - 1) / BLOCK)
    met = members.join(ends, "bucket").select(
        "bucket", "text_id", "class", block.alias("block"), F.explode(F.sequence(F.lit(0), "end")).alias("other")
    )
    met = met.select("bucket", "text_id", "class", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        ids, classes = rows["text_id"].to_numpy(), np.unique(rows["class"], return_inverse=True)[1]
        size = rows["shingles"].map(len).to_numpy()
        begins = np.cumsum(size) - size
        known, shingle = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True)
        links = []
        for i in np.flatnonzero(classes != np.bincount(classes).argmax()):
            held = np.zeros(len(known), np.int32)
            held[shingle[begins[i] : begins[i] + size[i]]] = 1
            common = np.add.reduceat(held[shingle], begins)
            near = np.flatnonzero((common >= similarity * (size[i] + size - common)) & (classes != classes[i]))
            reached, one = np.unique(classes[near], return_index=True)
            links += [(ids[i], ids[j]) for j in near[one]]
            classes[np.isin(classes, reached)] = classes[i]
        return pd.DataFrame(links, columns=["a", "b"])

    held = met.join(sets.select(F.col("doc_id").alias("text_id"), "shingles"), "text_id")
    return held.groupBy("bucket", "i", "j").applyInPandas(compare, "a long, b long")


def similar_texts(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame | None:
    """Verified links (a, b) that connect all similar texts sharing a bucket; None if there are none.

    `members` has bucket, text_id and crowd: how many texts share buckets with it. The
    most crowded texts lead, as the original of many edited copies is close to them all. A
    leader is compared with the later texts of its bucket that are not in its class yet. What
    is left of larger buckets is compared in blocks, until each pair of a bucket has been
    compared or is in one class.
    """
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("crowd"), "text_id"))
    members = stored(members.select("bucket", "text_id", F.col("text_id").alias("class"), place.alias("place")), "places")
    found, first = [], 1
    for leading in LEADERS:
        leaders = members.where(F.col("place").between(first, first + leading - 1)).select(
            "bucket", F.col("text_id").alias("leader"), F.col("class").alias("led_class"), F.col("place").alias("led_place")
        )
        pairs = members.join(leaders, "bucket").where("place > led_place AND class != led_class")
        pairs = pairs.select("text_id", "leader", "class", "led_class").distinct()
        links = stored(_verified(pairs, sets, similarity), "text_links")
        first += leading
        if not links.isEmpty():
            found.append(links.select(F.col("text_id").alias("a"), F.col("leader").alias("b")))
            joined = connected(links.select(F.col("class").alias("a"), F.col("led_class").alias("b")))
            members = members.join(joined.withColumnRenamed("id", "class"), "class", "left").select(
                "bucket", "text_id", F.coalesce("class_id", "class").alias("class"), "place"
            )
        open_buckets = (
            members.groupBy("bucket")
            .agg(F.min("class").alias("low"), F.max("class").alias("high"), F.max("place").alias("last"))
            .where((F.col("low") != F.col("high")) & (F.col("last") > first))
        )
        members = stored(members.join(open_buckets.select("bucket"), "bucket", "left_semi"), "places")
    found.append(stored(_block_links(members, sets, similarity), "block_links"))
    links = reduce(DataFrame.union, found)
    return None if links.isEmpty() else links


def near_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of documents whose five-word shingles, weighted by their occurrences, are similar.

    Returns doc_id, class_id (smallest doc_id of the class) and kept, one row for each
    row of `documents`. Documents belong together if a chain of pairs of at least
    `similarity` joins them. Words are lower-cased and separated by white space; texts of the
    same words are one class, among them all texts without words. Rows without a doc_id
    have no class and are kept. Rows that repeat a doc_id are expected to have one text.
    """
    marks = stored(sketches(documents), "sketches")
    texts = stored(
        marks.where("doc_id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc_id").alias("text_id"), F.first("buckets").alias("buckets")),
        "distinct_texts",
    )
    places = texts.select(F.explode("buckets").alias("bucket"), "text_id")
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(places.join(shared, "bucket"), "shared_buckets")
    crowds = stored(members.groupBy("text_id").agg(F.sum("n").alias("crowd")), "crowds")
    near = documents.select("doc_id", "text").join(
        crowds.select(F.col("text_id").alias("doc_id")), "doc_id", "left_semi"
    )
    sets = stored(shingle_sets(near).dropDuplicates(["doc_id"]), "shingle_sets")
    links = similar_texts(members.drop("n").join(crowds, "text_id"), sets, similarity)
    classed = marks.join(texts.select("content", "text_id"), "content", "left")
    if links is None:
        classed = classed.withColumn("class_id", F.col("text_id"))
    else:
        classes = connected(links).withColumnRenamed("id", "text_id")
        classed = classed.join(classes, "text_id", "left").withColumn("class_id", F.coalesce("class_id", "text_id"))
    class_id = F.when(F.col("doc_id").isNotNull(), F.col("class_id"))
    return classed.select(
        "doc_id", class_id.alias("class_id"), F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept")
    )
