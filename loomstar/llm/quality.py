"""Document quality by attention over passages.

A text is cut into passages, each described by its mix of characters and words. A small
network encodes every passage, a gated attention layer weighs them, and the weighted
mean gives the score. Labels are known for documents only; which passages speak for or
against a document is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE = 400
"""Bytes of a passage."""
CHUNK = 1 << 18
"""Bytes of text that a task describes at once."""
EXAMPLES = 8_000
"""Labelled documents that the network learns from, at most."""

SPACE, END, LOWER, UPPER, DIGIT, STOP, SIGN, OTHER = range(8)


def _kinds() -> np.ndarray:
    kinds = np.full(256, SIGN)
    kinds[0x80:] = OTHER
    for chars, kind in (
        (b" \t\r\v\f", SPACE),
        (b"\n", END),
        (bytes(range(97, 123)), LOWER),
        (bytes(range(65, 91)), UPPER),
        (b"0123456789", DIGIT),
        (b".,;:'\"()-?", STOP),
    ):
        kinds[list(chars)] = kind
    return kinds


KINDS = _kinds()
POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))
FEATURES = 64 + 3
SIZES = {"encode": (FEATURES, 24), "attend": (24, 12), "gate": (24, 12), "focus": (12,), "out": (24,)}


def passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and where each text's passages start.

    A text has one passage at least. Features are the frequencies of pairs of character
    kinds, words per byte, and how many words repeat the one or two words before.
    """
    lengths = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    counts = -(-lengths // PASSAGE)
    starts = np.cumsum(counts) - counts
    offset = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(starts, lengths) + offset // PASSAGE
    total = int(counts.sum())
    size = np.bincount(passage, minlength=total)[:, None]
    kind = KINDS[data]
    pairs = np.bincount(passage[:-1] * 64 + kind[:-1] * 8 + kind[1:], minlength=total * 64).reshape(total, 64)
    blank = kind <= END
    begins = np.flatnonzero(~blank & np.r_[True, blank[:-1]])
    words = np.zeros((total, 3))
    if len(begins):
        word = np.cumsum(~blank & np.r_[True, blank[:-1]]) - 1
        spot = (np.arange(len(data)) - begins[np.maximum(word, 0)]) & 63
        letters = np.where(blank, 0, data.astype(np.uint64) + 1) * POWERS[spot]
        hashes = np.add.reduceat(letters, begins)
        at = passage[begins]
        words[:, 0] = np.bincount(at, minlength=total)
        for back in (1, 2):
            same = np.r_[np.zeros(min(back, len(hashes)), bool), hashes[back:] == hashes[:-back]]
            words[:, back] = np.bincount(at, weights=same, minlength=total) / np.maximum(words[:, 0], 1)
        words[:, 0] /= size[:, 0]
    return np.hstack([pairs / size, words]).astype(np.float32), starts


def _chunks(texts: pd.Series) -> Iterator[list[bytes]]:
    texts = texts.fillna(b"")
    for _, part in texts.groupby(np.cumsum(texts.map(len).to_numpy(np.int64)) // CHUNK):
        yield part.to_list()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the output."""

    mean: np.ndarray
    spread: np.ndarray
    layers: dict[str, np.ndarray]

    def _forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, counts = self.layers, np.diff(np.r_[starts, len(features)])
        x = (features - self.mean) / self.spread
        h = np.tanh(x @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        energy = (t * g) @ w["focus"]
        odds = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), counts))
        share = odds / np.repeat(np.add.reduceat(odds, starts), counts)
        z = np.add.reduceat(share[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "share": share, "z": z, "p": _sigmoid(z @ w["out"] + w["bias"])}

    def score(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of a good document for each text."""
        return self._forward(features, starts)["p"]

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy, by layer."""
        w, f, counts = self.layers, self._forward(features, starts), np.diff(np.r_[starts, len(features)])
        error = (f["p"] - labels) / len(labels)
        up = np.repeat(error[:, None] * w["out"], counts, axis=0)
        pull = (up * f["h"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["share"] * pull, starts), counts)
        energy = f["share"] * (pull - mean)
        t = energy[:, None] * w["focus"] * f["g"] * (1 - f["t"] ** 2)
        g = energy[:, None] * w["focus"] * f["t"] * f["g"] * (1 - f["g"])
        h = (f["share"][:, None] * up + t @ w["attend"].T + g @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ h,
            "shift": h.sum(axis=0),
            "attend": f["h"].T @ t,
            "gate": f["h"].T @ g,
            "focus": (f["t"] * f["g"]).T @ energy,
            "out": f["z"].T @ error,
            "bias": error.sum(),
        }


def _fit(bags: list[np.ndarray], labels: np.ndarray, turns: int = 40, batch: int = 128) -> AttentionModel:
    """Train with Adam over shuffled batches of documents."""
    chance = np.random.default_rng(0)
    rows = np.concatenate(bags)
    layers = {k: chance.normal(0, s[0] ** -0.5, s) for k, s in SIZES.items()} | {"shift": np.zeros(24), "bias": np.zeros(())}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 0.01, layers)
    first = {k: np.zeros_like(v) for k, v in layers.items()}
    second = {k: np.zeros_like(v) for k, v in layers.items()}
    step = 0
    for _ in range(turns):
        order = chance.permutation(len(bags))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            counts = np.array([len(bags[i]) for i in part])
            slopes = model.gradients(np.concatenate([bags[i] for i in part]), np.cumsum(counts) - counts, labels[part])
            step += 1
            for k, slope in slopes.items():
                slope = slope + 1e-4 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                layers[k] = layers[k] - 0.005 * move
    return model


def train(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> AttentionModel:
    """Learn from labelled documents: `labels` has doc_id and quality (1 good, 0 bad).

    Takes at most `examples` labelled documents, chosen by a hash of their id; their
    passages' features, not their texts, come to the driver. Labels that are neither 0
    nor 1 are left out. If no labelled document is left, the model scores every text 0.5.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(examples)
        .dropDuplicates(["doc_id"])
    )

    @F.pandas_udf("binary")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([passages([t])[0].tobytes() for t in texts.fillna(b"")])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = (
        texts.join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", described("text").alias("features"))
        .toPandas()
        .sort_values("doc_id")
    )
    if found.empty:
        layers = {k: np.zeros(s) for k, s in SIZES.items()} | {"shift": np.zeros(24), "bias": np.zeros(())}
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), layers)
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in found["features"]]
    return _fit(bags, found["quality"].to_numpy(np.float64))


def score(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """Add `score`, the probability that a document is good, from its text alone.

    Replaces a column of that name. Null and empty texts are scored as one empty passage.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        found = [shared.value.score(*passages(part)) for part in _chunks(texts)]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return documents.withColumn("score", scored(F.col("text").cast("binary")))
