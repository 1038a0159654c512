"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES = (1, 2, 3)
BINS = 1 << 16
CHUNK = 1 << 20
"""Characters that a task scores at once."""


def ngram_bins(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the bins of all n-grams and the text that each is in."""
    chars = np.frombuffer("".join(texts).lower().encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = [len(t.lower()) for t in texts]
    owner = np.repeat(np.arange(len(texts)), lengths)
    mixed = np.zeros(len(chars), np.uint64)
    for size in range(1, max(SIZES) + 1):
        mixed = (mixed[: len(chars) - size + 1] * np.uint64(0x100000001B3)) ^ chars[size - 1 :]
        if size in SIZES and len(mixed):
            whole = owner[: len(mixed)] == owner[size - 1 :]
            spread = (mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
            yield spread[whole].astype(np.int64), owner[: len(mixed)][whole]


def _pieces(texts: pd.Series) -> Iterator[list[str]]:
    """Texts in runs of about CHUNK characters."""
    sizes = np.cumsum(texts.str.len().to_numpy(np.int64)) // CHUNK
    for _, part in texts.groupby(sizes):
        yield part.to_list()


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and per bin and language the logarithm of its probability."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability of each language for each text."""
        total = np.tile(self.prior, (len(texts), 1))
        for bins, owner in ngram_bins(texts):
            if len(bins):
                starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                total[owner[starts]] += np.add.reduceat(self.weights[bins], starts, dtype=np.float64)
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def train(documents: DataFrame) -> LanguageModel:
    """Learn from every row with a text and a lang.

    Each task adds up its counts and returns one vector per language, so what reaches
    the driver does not grow with the texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                total = counts.setdefault(lang, np.zeros(BINS, np.int64))
                rows[lang] = rows.get(lang, 0) + len(texts)
                for part in _pieces(texts):
                    for bins, _ in ngram_bins(part):
                        total += np.bincount(bins, minlength=BINS)
        for lang, total in counts.items():
            yield pd.DataFrame({"lang": [lang], "n": [rows[lang]], "counts": [total.tobytes()]})

    def add(batches: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in batches["counts"])
        return pd.DataFrame({"lang": batches["lang"][:1], "n": [batches["n"].sum()], "counts": [total.tobytes()]})

    schema = "lang string, n long, counts binary"
    known = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    parts = known.mapInPandas(count, schema)
    # Two steps, so that no task adds up the vectors of all tasks.
    some = parts.groupBy("lang", F.pmod(F.spark_partition_id(), F.lit(64))).applyInPandas(add, schema)
    found = some.groupBy("lang").applyInPandas(add, schema).orderBy("lang").toPandas()
    if found.empty:
        return LanguageModel([], np.zeros((BINS, 0), np.float32), np.zeros(0))
    counts = np.stack([np.frombuffer(c, np.int64) for c in found["counts"]]) + 0.5
    weights = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
    return LanguageModel(found["lang"].to_list(), weights, np.log(found["n"] / found["n"].sum()).to_numpy())


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row: doc_id, lang_pred and score, the probability of that language.

    Reads only doc_id and text. A text that is null or has no letter is `und` with
    score 0, and so is every text if the model has learned no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, names, sure = shared.value, [], []
        for part in _pieces(texts.fillna("")):
            scores = known.scores(part) if known.languages else np.zeros((len(part), 1))
            for text, chances in zip(part, scores):
                if known.languages and any(map(str.isalpha, text)):
                    names.append(known.languages[chances.argmax()])
                    sure.append(float(chances.max()))
                else:
                    names.append("und")
                    sure.append(0.0)
        return pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": pd.Series(sure, dtype=float)})

    found = documents.select("doc_id", predict(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")
