"""Phrases whose words occur together more often than apart.

Each word starts one window: itself and the words after it in its piece of text, as lead
columns, padded to the longest phrase. Only these windows are counted. ROLLUP then sums the
counts over ever shorter prefixes, which gives the count of every shorter phrase as well.

Most windows occur once, and would fill the shuffle. A first pass counts words, pairs and triples
by a hash, and marks the frequent ones in a table of bits. A window ends before the first of them
that is certainly rare, since no frequent phrase holds one. This loses no frequent phrase,
whatever hashes meet; it only shortens what is counted.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.llm.tables import stored

LONGEST = 4
"""Words of the longest phrase, and of each window."""
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
HASHES = 2**40
MAX_BITS = 2**28
"""Bits of the largest table of frequent words, pairs and triples: 32 MB. With more of them it lets more windows through."""


def pieces(documents: DataFrame) -> DataFrame:
    """lang and words (an array) of each piece of text between punctuation marks or line ends."""
    text = F.translate(F.coalesce(F.col("text"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    cut = documents.select(
        F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.explode(F.split(text, r"[.,;:!?\x0A-\x0D]")).alias("piece")
    )
    return cut.select("lang", F.array_remove(F.split("piece", r"[\x20\x09]+"), "").alias("words"))


def windows(cut: DataFrame) -> DataFrame:
    """lang and w1, w2 ...: each word with those after it in its piece, null beyond its end."""
    lead = [F.slice("words", F.lit(i), F.greatest(F.size("words"), F.lit(1))) for i in range(1, LONGEST + 1)]
    zipped = F.arrays_zip(*(column.alias(name) for column, name in zip(lead, WORDS)))
    return cut.select("lang", F.inline(zipped).alias(*WORDS))


def hashed(*words: str) -> F.Column:
    """A number for neighbouring words in their language."""
    return F.pmod(F.xxhash64("lang", *words), F.lit(HASHES))


def frequent(rows: DataFrame, least: int) -> DataFrame:
    """One row with `bits`, an array of longs: a set bit for each word, pair and triple that may occur `least` times."""
    parts = [F.when(F.col(WORDS[i]).isNotNull(), hashed(*WORDS[: i + 1])) for i in range(3)]
    found = stored(
        rows.select(F.explode(F.array(*parts)).alias("hash"))
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("hash").isNotNull() & (F.col("n") >= least))
        .select("hash"),
        "frequent_hashes",
    )
    size = min(MAX_BITS, 1 << max(10, (16 * found.count()).bit_length())) // 64
    marked = found.groupBy(F.pmod(F.shiftright("hash", 6), F.lit(size)).alias("id")).agg(
        F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits")
    )
    every = rows.sparkSession.range(size).join(marked, "id", "left")
    row = F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.agg(F.sort_array(F.collect_list(row))["bits"].alias("bits"))


def shortened(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Windows that end before their first word, pair or triple outside `marks`, padded with empty words."""
    bits = marks.scalar()

    def marked(*words: str) -> F.Column:
        number = hashed(*words)
        part = F.get(bits, F.pmod(F.shiftright(number, 6), F.size(bits)).cast("int"))
        return F.getbit(part, F.pmod(number, F.lit(64)).cast("int")) == 1

    rows = rows.withColumn("w1", F.when(marked("w1"), F.col("w1")).otherwise(""))
    for i, word in enumerate(WORDS[1:], 1):
        goes_on = (F.col(WORDS[i - 1]) != "") & F.col(word).isNotNull()
        last = WORDS[max(0, i - 2) : i + 1]
        rows = rows.withColumn(word, F.when(goes_on, F.when(marked(*last), F.col(word)).otherwise("")).otherwise(""))
    return rows


def phrase_counts(documents: DataFrame, least: int) -> DataFrame:
    """lang, words and n of every phrase of up to LONGEST words that occurs `least` times.

    A row with no words has the number of all words of its language.
    """
    rows = windows(pieces(documents))
    counted = shortened(rows, stored(frequent(rows, least), "frequent_bits")).groupBy("lang", *WORDS).agg(
        F.count(F.lit(1)).alias("n")
    )
    sums = counted.rollup("lang", *WORDS).agg(F.sum("n").alias("n"))
    words = F.array_compact(F.array(*WORDS))
    # A prefix that ends in padding repeats a shorter one.
    return sums.select("lang", words.alias("words"), "n").where(
        F.col("lang").isNotNull() & ((F.size("words") == 0) | ((F.col("n") >= least) & ~F.array_contains("words", "")))
    )


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """The phrases of each language that score highest.

    `documents` has text and lang; null texts are empty, and a null language is "und". A-Z are lower-cased. Phrases
    of 2 to 4 words within a piece of text count if they occur at least `least` times. Cut in two parts,
    a phrase that occurs a times scores floor(2000000 * a / (l + r)), with l and r the counts of
    its parts; the cut with the lowest score counts, at equal scores the first. A phrase inside a longer one that
    occurs at least `inside` percent as often is left out. Returns lang, rank, phrase, a, l, r, n (words of the
    language) and score for the first `top` of each language; equal scores rank by a, then by
    phrase. Repeated rows count each. Languages without such phrases, and empty tables, give no rows.
    """
    counts = stored(phrase_counts(documents, least), "phrase_counts")
    found = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    part = lambda name: counts.select("lang", F.col("words").alias(f"{name}_words"), F.col("n").alias(name))
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "words", "a", "k", F.expr("slice(words, 1, k)").alias("l_words"), F.expr("slice(words, k + 1, size(words))").alias("r_words")
    )
    # Decimals hold the product, which may pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (
        cuts.join(part("l"), ["lang", "l_words"])
        .join(part("r"), ["lang", "r_words"])
        .groupBy("lang", "words", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "words", "a", "cut.*")
    )
    shorter = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> "
        "transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))"
    )
    around = (
        found.where(F.size("words") > 2)
        .select("lang", F.explode(shorter).alias("words"), "a")
        .groupBy("lang", "words")
        .agg(F.max("a").alias("longer"))
    )
    own = scored.join(around, ["lang", "words"], "left").where(
        F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside, F.lit(True))
    )
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    phrase = F.array_join("words", " ")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), phrase)
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", "rank", phrase.alias("phrase"), "a", "l", "r", "n", F.col("score").cast("long").alias("score")
    )
