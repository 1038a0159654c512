"""A tagger of characters: an LSTM in both directions under a conditional random field.

Plain numpy, for training on a few thousand labelled passages and for tagging windows of text
in Spark tasks. Arrays keep the windows of a batch in their last dimension, so every step
works on long contiguous rows.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 100
"""Kinds of characters: 0 is padding, 1-95 printable ASCII, then blanks, letters, digits and others."""


def symbols(text: str) -> np.ndarray:
    """The kind of each character of a text."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.where((points >= 32) & (points < 127), points - 31, 99).astype(np.uint8)
    kinds[(points >= 9) & (points <= 13)] = 96
    kinds[(points >= 0xC0) & (points < 0x2000)] = 97
    kinds[points >= 0x3040] = 98
    return kinds


class Tagger:
    """Tags each character of equally long windows with one of `tags` numbers; 0 is no tag."""

    def __init__(self, tags: int, hidden: int = 8, features: int = 6, seed: int = 0):
        draw = np.random.default_rng(seed)
        n = features + 1 + hidden  # features of the character, a constant, the state before it
        self.hidden, self.features = hidden, features
        self.parts = {
            "look": draw.normal(0, 0.5, (features, SYMBOLS)),
            "cell": draw.normal(0, 0.3, (2, 4 * hidden, n)),
            "out": draw.normal(0, 0.3, (tags, 2 * hidden + 1)),
            "moves": np.zeros((tags, tags)),
        }
        self.parts["cell"][:, hidden : 2 * hidden, features] = 1.0  # remember at first
        self.parts = {name: part.astype(np.float32) for name, part in self.parts.items()}

    def read(self, kinds: np.ndarray, keep: bool = False):
        """Scores (time, tags, windows) of kinds (time, windows); with `keep` what training needs, too."""
        time, size = kinds.shape
        h, f, cell = self.hidden, self.features, self.parts["cell"]
        seen = np.take(self.parts["look"], kinds, axis=1)
        inputs = np.ones((time if keep else 1, 2, f + 1 + h, size), np.float32)
        gates = np.empty((time if keep else 1, 2, 4 * h, size), np.float32)
        cells = np.zeros((time + 1 if keep else 1, 2, h, size), np.float32)
        tanhs = np.empty((time if keep else 1, 2, h, size), np.float32)
        states = np.empty((time, 2 * h + 1, size), np.float32)
        states[:, 2 * h] = 1
        state = np.zeros((2, h, size), np.float32)
        for t in range(time):
            at, back = (t if keep else 0), time - 1 - t
            x, a, tanh = inputs[at], gates[at], tanhs[at]
            x[0, :f], x[1, :f], x[:, f + 1 :] = seen[:, t], seen[:, back], state
            np.matmul(cell, x, out=a)
            np.tanh(a, out=a)
            a[:, : 3 * h] *= 0.5
            a[:, : 3 * h] += 0.5
            enter, stay, leave, new = (a[:, i * h : (i + 1) * h] for i in range(4))
            c = cells[at + 1] if keep else cells[0]
            np.multiply(stay, cells[at], out=c)
            c += enter * new
            np.tanh(c, out=tanh)
            np.multiply(leave, tanh, out=state)
            states[t, :h], states[back, h : 2 * h] = state[0], state[1]
        scores = np.matmul(self.parts["out"], states)
        return (scores, (inputs, gates, cells, tanhs, states)) if keep else scores

    def slopes(self, kinds: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss of a batch, the negative log likelihood of its tags, and its derivatives."""
        time, size = kinds.shape
        h, f = self.hidden, self.features
        scores, (inputs, gates, cells, tanhs, states) = self.read(kinds, keep=True)
        moves = np.exp(self.parts["moves"].astype(np.float64))
        top = scores.max(axis=1, keepdims=True)
        chance = np.exp((scores - top).astype(np.float64))
        ahead, behind = np.empty_like(chance), np.ones_like(chance)
        ahead[0], scale = chance[0], np.empty((time, 1, size))
        for t in range(time):
            if t:
                ahead[t] = chance[t] * (moves.T @ ahead[t - 1])
            scale[t] = ahead[t].sum(axis=0, keepdims=True)
            ahead[t] /= scale[t]
        for t in range(time - 2, -1, -1):
            behind[t] = moves @ (chance[t + 1] * behind[t + 1]) / scale[t + 1]
        right = tags[:, None, :] == np.arange(len(moves))[None, :, None]
        loss = np.log(scale).sum() + top.sum() - scores[right].sum() - self.parts["moves"][tags[:-1], tags[1:]].sum()
        slope = (ahead * behind - right).astype(np.float32) / size
        later = chance[1:] * behind[1:] / scale[1:]
        pairs = moves * np.einsum("tib,tjb->ij", ahead[:-1], later)
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)

        found = {"moves": pairs / size, "out": np.einsum("tkb,thb->kh", slope, states)}
        to_states = np.matmul(self.parts["out"].T, slope)
        to_gates, to_seen = np.empty_like(gates), np.zeros((f, time, size), np.float32)
        carried, to_cell = np.zeros((2, h, size), np.float32), np.zeros((2, h, size), np.float32)
        turned = self.parts["cell"].transpose(0, 2, 1)
        for t in range(time - 1, -1, -1):
            back, a, d = time - 1 - t, gates[t], to_gates[t]
            enter, stay, leave, new = (a[:, i * h : (i + 1) * h] for i in range(4))
            to_state = carried + np.stack([to_states[t, :h], to_states[back, h : 2 * h]])
            to_cell += to_state * leave * (1 - tanhs[t] ** 2)
            d[:, :h], d[:, h : 2 * h], d[:, 2 * h : 3 * h] = to_cell * new, to_cell * cells[t], to_state * tanhs[t]
            d[:, : 3 * h] *= 2 * a[:, : 3 * h] * (1 - a[:, : 3 * h])
            d[:, 3 * h :] = to_cell * enter * (1 - new**2)
            to_cell = to_cell * stay
            to_inputs = turned @ d
            carried = to_inputs[:, f + 1 :]
            to_seen[:, t] += to_inputs[0, :f]
            to_seen[:, back] += to_inputs[1, :f]
        found["cell"] = np.einsum("tdgb,tdnb->dgn", to_gates, inputs, optimize=True)
        flat = kinds.ravel()
        found["look"] = np.stack([np.bincount(flat, row.ravel(), SYMBOLS) for row in to_seen])
        return float(loss) / size, found

    def learn(self, kinds: np.ndarray, tags: np.ndarray, steps: int, batch: int = 128, rate: float = 0.02, seed: int = 0) -> None:
        """Fit to windows (time, windows) of characters and their tags, by Adam over random batches."""
        draw = np.random.default_rng(seed)
        mean = {name: np.zeros_like(part) for name, part in self.parts.items()}
        spread = {name: np.zeros_like(part) for name, part in self.parts.items()}
        for step in range(1, steps + 1):
            chosen = draw.integers(0, kinds.shape[1], batch)
            _, found = self.slopes(kinds[:, chosen], tags[:, chosen])
            size = np.sqrt(sum(float((slope**2).sum()) for slope in found.values()))
            pace = rate * min(1.0, step / 20) * (1 - step / (steps + 1))
            for name, slope in found.items():
                slope = slope * min(1.0, 5.0 / max(size, 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                spread[name] = 0.99 * spread[name] + 0.01 * slope**2
                change = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                self.parts[name] = (self.parts[name] - pace * change).astype(np.float32)

    def tag(self, kinds: np.ndarray) -> np.ndarray:
        """The likeliest tags (time, windows) of whole windows."""
        scores, moves = self.read(kinds), self.parts["moves"]
        best = np.zeros(kinds.shape, np.uint8)
        # What a run of tags up to each character gains at most over no tags at all. Windows in
        # which no run gains anything have no tags.
        plain = moves[0, 0]
        enter, stay, leave = moves[0, 1:].max() - plain, moves[1:, 1:].max() - plain, moves[1:, 0].max() - plain
        margins = scores[:, 1:].max(axis=1) - scores[:, 0]
        run = peak = margins[0]
        for margin in margins[1:]:
            run = np.maximum(run + stay, enter) + margin
            peak = np.maximum(peak, run)
        open_ = np.flatnonzero((peak + leave >= 0) | (run >= 0))
        if not len(open_):
            return best
        scores = scores[:, :, open_]
        total, came = scores[0], np.empty(scores.shape, np.uint8)
        for t in range(1, len(scores)):
            ways = total[:, None] + moves[:, :, None]
            came[t] = ways.argmax(axis=0)
            total = ways.max(axis=0) + scores[t]
        path, columns = total.argmax(axis=0), np.arange(len(open_))
        for t in range(len(scores) - 1, -1, -1):
            best[t, open_] = path
            path = came[t, path, columns] if t else path
        return best
