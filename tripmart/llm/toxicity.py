"""A convolutional toxicity classifier over hashed word embeddings, trained in numpy.

A word's vector is the sum of two rows, one from each of two hashed tables, so that two words
rarely share a vector. Filters of several widths slide over the vectors, each keeps its
largest response in the text, and a logistic layer turns the responses into a score.
Decision thresholds are calibrated for each language on labelled texts kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm import hashing

#: Labelled texts that a model is fitted on, at most.
TRAINING_ROWS = 10_000

_BITS, _DIM, _FILTERS, _WIDTHS = 16, 6, 4, (1, 2, 3)
#: Share of the labelled texts that only calibrates thresholds.
_CALIBRATION = 0.25
#: Share of the training texts, and their least number, that must hold a word for it to count as evidence.
_SUPPORT, _LEAST_TEXTS = 0.001, 3


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _rows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A word's row in each of the two tables."""
    mask = np.uint64((1 << _BITS) - 1)
    return ((hashes >> np.uint64(64 - _BITS)).astype(np.int32), ((hashes >> np.uint64(20)) & mask).astype(np.int32))


def _supported(texts: list[np.ndarray]) -> np.ndarray:
    """Sorted hashes of the words that enough texts hold; rarer ones would only recall single texts."""
    found, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *map(np.unique, texts)]), return_counts=True)
    return found[counts >= max(_LEAST_TEXTS, _SUPPORT * len(texts))]


def _among(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which words stand in the sorted array ``known``."""
    return np.searchsorted(known, words, "right") > np.searchsorted(known, words)


def _largest(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Column maxima of each text's rows, 0 at least; texts without rows get 0."""
    out = np.zeros((len(bounds) - 1, values.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(bounds) > 0)
    if len(full):
        out[full] = np.maximum(np.maximum.reduceat(values, bounds[full], axis=0), 0)
    return out


@dataclass
class ToxicityModel:
    """Weights, and thresholds by language with one for all others."""

    tables: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    offset: float
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def initial(cls, texts: list[np.ndarray], labels: np.ndarray, known: np.ndarray) -> ToxicityModel:
        """Random weights; the vectors' first value starts as the log odds of the word's rows."""
        rng = np.random.default_rng(7)
        tables = rng.normal(0, 0.02, (2, 1 << _BITS, _DIM)).astype(np.float32)
        seen = np.zeros((2, 2, 1 << _BITS))
        for text, label in zip(texts, labels):
            for k, rows in enumerate(_rows(text[_among(text, known)])):
                seen[k, int(label), np.unique(rows)] += 1
        share = np.maximum([np.sum(labels == 0), np.sum(labels == 1)], 1)
        odds = np.log((seen[:, 1] + 1) / (share[1] + 20)) - np.log((seen[:, 0] + 1) / (share[0] + 20))
        prior = np.log((0 + 1) / (share[1] + 20)) - np.log((0 + 1) / (share[0] + 20))
        tables[:, :, 0] = np.clip(odds - prior, -1, 4) / 4
        filters = {w: rng.normal(0, 0.1, (w, _DIM, _FILTERS)).astype(np.float32) for w in _WIDTHS}
        for w in _WIDTHS:
            filters[w][0, 0] += 1
        n = len(_WIDTHS) * _FILTERS
        return cls(tables, filters, {w: np.full(_FILTERS, -0.5, np.float32) for w in _WIDTHS},
                   np.full(n, 3 / n, np.float32), -2.0)

    def _responses(self, vectors: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
        """Filter responses at every word; a window that would leave its text ends with it."""
        out = vectors @ self.filters[width][0] + self.biases[width]
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(vectors))
        for k in range(1, width):
            out[:-k] += (vectors[k:] @ self.filters[width][k]) * (left[:-k, None] > k)
        return out

    def step(self, texts: list[np.ndarray], labels: np.ndarray, known: np.ndarray, rate: float, squares: dict) -> None:
        """One gradient step; only each filter's strongest window in a text takes part."""
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        rows = _rows(np.concatenate(texts))
        vectors = self.tables[0][rows[0]] + self.tables[1][rows[1]]
        pooled, places = [], []
        for w in _WIDTHS:
            values = self._responses(vectors, bounds, w)
            place = np.array([a + values[a:b].argmax(axis=0) if b > a else np.zeros(_FILTERS, int)
                              for a, b in zip(bounds[:-1], bounds[1:])])
            pooled.append(_largest(values, bounds))
            places.append(place)
        features = np.hstack(pooled)
        error = ((_sigmoid(features @ self.output + self.offset) - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.output * (features > 0)

        def move(name, weights, slope, at=...):
            total = squares.setdefault(name, np.full_like(weights, 1e-4))
            total[at] += slope**2
            weights[at] -= rate * slope / np.sqrt(total[at])

        slopes = np.zeros_like(vectors)
        for i, w in enumerate(_WIDTHS):
            part = back[:, i * _FILTERS:(i + 1) * _FILTERS]
            change = np.zeros_like(self.filters[w])
            for k in range(w):
                at = np.minimum(places[i] + k, len(vectors) - 1)
                inside = part * (places[i] + k < bounds[1:, None])
                change[k] = np.einsum("tf,tfd->df", inside, vectors[at])
                np.add.at(slopes, at, inside[..., None] * self.filters[w][k].T[None])
            move(f"filter{w}", self.filters[w], change)
            move(f"bias{w}", self.biases[w], part.sum(axis=0))
        move("output", self.output, features.T @ error)
        self.offset -= rate * float(error.sum())
        touched = np.flatnonzero(np.abs(slopes).sum(axis=1))
        touched = touched[_among(np.concatenate(texts)[touched], known)]
        for k in range(2):
            at, owner = np.unique(rows[k][touched], return_inverse=True)
            total = np.zeros((len(at), _DIM), np.float32)
            np.add.at(total, owner, slopes[touched])
            move(f"table{k}", self.tables[k], total, at)

    def scorer(self):
        """A function from words to one score per text, with the filters applied to the tables once."""
        joined = np.hstack([self.filters[w][k] for w in _WIDTHS for k in range(w)])
        first, second = (np.ascontiguousarray(t @ joined) for t in self.tables)

        def score(words: hashing.Words) -> np.ndarray:
            a, b = _rows(words.hashes)
            values = first[a]
            values += second[b]
            left = np.repeat(words.bounds[1:], words.counts()) - np.arange(len(a))
            pooled, at = [], 0
            for w in _WIDTHS:
                out = values[:, at:at + _FILTERS] + self.biases[w]
                for k in range(1, w):
                    at += _FILTERS
                    out[:-k] += values[k:, at:at + _FILTERS] * (left[:-k, None] > k)
                at += _FILTERS
                pooled.append(_largest(out, words.bounds))
            return _sigmoid(np.hstack(pooled) @ self.output + self.offset).astype(float)

        return score


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the best F1, halfway between the scores on its two sides."""
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + max(hits[-1], 1))
    f1[:-1][scores[:-1] == scores[1:]] = -1
    k = int(f1.argmax())
    return float(scores[k] + scores[k + 1]) / 2 if k + 1 < len(scores) else 0.5


def train(labelled: DataFrame, *, text: str = "text", label: str = "toxic", lang: str = "lang",
          epochs: int = 6, batch: int = 64, least: int = 25) -> ToxicityModel:
    """Fit a model to ``labelled``, whose rows the caller bounds (see ``TRAINING_ROWS``).

    Rows without a label are left out, and equal texts count once. A language gets its own threshold if it has ``least``
    toxic texts for calibration. Without any labelled row every score is the starting one.
    """
    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        words = hashing.words(texts, hashing.ALPHANUMERIC)
        return pa.array([words.hashes[a:b].tobytes() for a, b in zip(words.bounds[:-1], words.bounds[1:])], pa.binary())

    rows = labelled.where(F.col(label).isNotNull()).select(
        hashed(F.col(text)).alias("words"), F.col(label).cast("int").alias("label"), F.col(lang).alias("lang"))
    found = sorted({r.words: r for r in sorted(rows.collect(), key=lambda r: (r.label, r.lang or ""))}.values(),
                   key=lambda r: r.words)
    rng = np.random.default_rng(11)
    rng.shuffle(found)
    texts = [np.frombuffer(r.words, np.uint64) for r in found]
    labels = np.array([r.label for r in found], np.float32)
    held = int(len(found) * _CALIBRATION)
    known = _supported(texts[held:])
    model = ToxicityModel.initial(texts[held:], labels[held:], known)
    squares: dict = {}
    for epoch in range(epochs if len(found) > held else 0):
        order = rng.permutation(np.arange(held, len(found)))
        for at in range(0, len(order), batch):
            pick = [i for i in order[at:at + batch] if len(texts[i])]
            if pick:
                model.step([texts[i] for i in pick], labels[pick], known, 0.05 / (1 + epoch), squares)
    if held and labels[:held].any():
        score = model.scorer()
        scores = np.array([score(hashing.Words(t, np.array([0, len(t)])))[0] for t in texts[:held]])
        model.threshold = _best_threshold(scores, labels[:held])
        langs = np.array([r.lang or "" for r in found[:held]])
        for name in np.unique(langs[langs != ""]).tolist():
            own = langs == name
            if labels[:held][own].sum() >= least:
                model.thresholds[name] = _best_threshold(scores[own], labels[:held][own])
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", lang: str = "lang",
                  column: str = "toxicity") -> DataFrame:
    """``docs`` with ``column``: the text's score from 0 to 1, its language's threshold and the verdict.

    Whole texts are scored, one scan and no shuffle. The score depends on the text alone; null
    and empty texts get the score of no evidence. Languages without a threshold of their own,
    null included, use the common one. A column already named ``column`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = shared.value.scorer()
        for batch in texts:
            yield pa.array(np.concatenate([np.empty(0)] + [
                scorer(hashing.words(part, hashing.ALPHANUMERIC)) for part in hashing.slices(batch)]))

    threshold = F.lit(model.threshold)
    for name, value in model.thresholds.items():
        threshold = F.when(F.col(lang) == name, value).otherwise(threshold)
    scored = docs.withColumn(column, score(F.col(text)))
    return scored.withColumn(column, F.struct(
        F.col(column).alias("score"), threshold.alias("threshold"), (F.col(column) >= threshold).alias("toxic")))
