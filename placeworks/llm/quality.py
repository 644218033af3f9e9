"""Text quality by a linear-chain conditional random field over lines.

Every line is good or bad. A line's evidence comes from its own character statistics and those of the
lines beside it, and neighbouring lines tend to share their label. The model is fitted on lines that
inherit their document's label. A document's quality is the mean of its lines' marginal probabilities,
weighted by length and calibrated on the labelled documents.

With two labels, a forward or backward message is one number per line, the log odds of good to bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeworks.llm.shingles import text_bytes, word_hashes

#: The model is fitted on at most so many labelled documents, and so many first lines of each.
TRAIN_DOCUMENTS = 3000
STEPS, RATE, PENALTY = 250, 0.05, 1e-3
REJECT_BELOW = 0.3
_ROWS = 500


def _characters(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


_KINDS = [_characters(bytes(range(65, 91))), _characters(bytes(range(97, 123))), np.arange(256) >= 128,
          _characters(b"0123456789"), _characters(b" \t"), _characters(b".,;:'\"?()-"), _characters(b"!"),
          _characters(b"#$%&*+/<=>@[\\]^_`{|}~")]
FEATURES = 3 * (len(_KINDS) + 5) + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features per line, bytes per line, lines per text); an empty or null text has one empty line."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    lines = np.diff(np.searchsorted(breaks, offsets)) + 1
    size = ends - starts
    counts = []
    for kind in _KINDS:
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        counts.append(total[ends] - total[starts])
    value = np.concatenate([[0], np.cumsum(data, dtype=np.int64)])
    value = value[ends] - value[starts]
    again = np.zeros(len(size))
    again[1:] = (size[1:] == size[:-1]) & (value[1:] == value[:-1])
    words, n_words = word_hashes(data, np.append(starts, len(data)))
    repeats = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])
    last = np.cumsum(n_words)
    stutter = (repeats[last] - repeats[last - n_words]) / np.maximum(n_words, 1)
    own = np.stack([c / np.maximum(size, 1) for c in counts] + [
        np.log1p(size) / 8, np.minimum(size / (n_words + 1), 40) / 40, again, stutter, size == 0], axis=1)
    first = np.cumsum(lines) - lines
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[first + lines - 1] = 0, 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1), size, lines


def _pass(message: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Carry log odds over one transition; t[i, j] is the score of label j behind label i."""
    return np.logaddexp(message + t[1, 1], t[0, 1]) - np.logaddexp(message + t[1, 0], t[0, 0])


def messages(evidence: np.ndarray, lines: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds that reach each line from its text's earlier and later lines."""
    forward, backward = np.zeros(len(evidence)), np.zeros(len(evidence))
    order = np.argsort(-lines, kind="stable")
    first, last = (np.cumsum(lines) - lines)[order], (np.cumsum(lines) - 1)[order]
    longer = len(lines) - np.searchsorted(np.sort(lines), np.arange(1, int(lines.max(initial=0))), "right")
    for step, n in enumerate(longer.tolist(), 1):
        at = first[:n] + step
        forward[at] = _pass(forward[at - 1] + evidence[at - 1], t)
        at = last[:n] - step
        backward[at] = _pass(backward[at + 1] + evidence[at + 1], t.T)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class LineModel:
    """Fitted weights; ``slope`` and ``shift`` calibrate a document's mean."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def line_quality(self, features: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """The marginal probability that each line is good."""
        evidence = (features - self.mean) / self.scale @ self.weights
        forward, backward = messages(evidence, lines, self.transitions)
        return _sigmoid(forward + evidence + backward)

    def log_odds(self, features: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
        first = np.cumsum(lines) - lines
        good = np.add.reduceat(self.line_quality(features, lines) * (size + 1), first)
        share = np.clip(good / np.add.reduceat(size + 1, first), 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's quality from 0 to 1."""
        return _sigmoid(self.slope * self.log_odds(*line_features(texts)) + self.shift)


def _ascend(gradient, parameters: np.ndarray) -> np.ndarray:
    """Adam."""
    m, v = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        g = gradient(parameters)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        parameters = parameters + RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return parameters


def fit(features: np.ndarray, size: np.ndarray, lines: np.ndarray, good: np.ndarray) -> LineModel:
    """Fit the model to labelled texts by their likelihood."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    mean[-1], scale[-1] = 0, 1
    x, y = (features - mean) / scale, np.repeat(good, lines).astype(float)
    inner = np.ones(len(x), bool)
    inner[np.cumsum(lines) - lines] = False
    at = np.flatnonzero(inner)

    def gradient(p: np.ndarray) -> np.ndarray:
        evidence, t = x @ p[:-4], p[-4:].reshape(2, 2)
        forward, backward = messages(evidence, lines, t)
        g = x.T @ (y - _sigmoid(forward + evidence + backward))
        left, right = forward[at - 1] + evidence[at - 1], evidence[at] + backward[at]
        pair = np.stack([i * left + j * right + t[i, j] for i in (0, 1) for j in (0, 1)])
        pair = np.exp(pair - pair.max(axis=0))
        seen = np.bincount((2 * y[at - 1] + y[at]).astype(int), minlength=4)
        return np.concatenate([g, seen - (pair / pair.sum(axis=0)).sum(axis=1)]) / len(x) - PENALTY * p

    p = _ascend(gradient, np.zeros(x.shape[1] + 4))
    model = LineModel(mean, scale, p[:-4], p[-4:].reshape(2, 2))
    odds = model.log_odds(features, size, lines)

    def calibrate(q: np.ndarray) -> np.ndarray:
        miss = good - _sigmoid(q[0] * odds + q[1])
        return np.array([(miss * odds).mean(), miss.mean()]) - PENALTY * q
    model.slope, model.shift = _ascend(calibrate, np.array([1.0, 0.0])).tolist()
    return model


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, size, lines = line_features(batch["text"])
        ends = np.cumsum(lines)
        for end, n, good in zip(ends.tolist(), lines.tolist(), batch["quality"].to_pylist()):
            part = slice(end - n, end)
            yield pa.RecordBatch.from_pydict({"good": [good], "size": [size[part].tolist()],
                                              "features": [features[part].astype("<f4").tobytes()]})


def train(docs: DataFrame, labels: DataFrame, learn_from: Column) -> LineModel:
    """Fit on labelled documents for which ``learn_from`` holds, picked by a hash of their id.

    Without documents of both labels there is nothing to tell apart; then every text scores the share of
    good ones, or 0.5.
    """
    known = labels.filter(F.col("quality").isNotNull() & learn_from).select("doc_id", "quality")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "quality") \
        .mapInArrow(_sampled, "good long, size array<long>, features binary").toArrow()
    good = rows["good"].to_numpy() > 0
    if good.all() or not good.any():
        share = good.mean() if len(good) else 0.5
        odds = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
        return LineModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), np.zeros((2, 2)), 0.0, odds)
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), "<f4").reshape(-1, FEATURES).astype(float)
    sizes = [np.array(s) for s in rows["size"].to_pylist()]
    return fit(features, np.concatenate(sizes), np.array([len(s) for s in sizes]), good)


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Add ``score`` to each row of ``docs``: the quality of its ``text`` from 0 to 1; null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                score = pa.array(model.score(part.column("text")), pa.float64())
                columns = [*(c for c, n in zip(part.columns, part.schema.names) if n != "score"), score]
                yield pa.RecordBatch.from_arrays(columns, [*(n for n in part.schema.names if n != "score"), "score"])
    schema = docs.drop("score").schema.add("score", "double")
    return docs.mapInArrow(run, schema)
