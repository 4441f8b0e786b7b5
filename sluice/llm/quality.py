"""Document quality from labelled lines.

A linear-chain conditional random field calls every line of a text good or
bad, by features of the line and of the lines beside it and by the label of
its neighbours.  A document's quality is the mean probability of its lines to
be good, weighted by their lengths.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sluice.llm.samples import labelled_texts
from sluice.llm.text_arrays import Words, add_fields, runs, slices, text_column

RESULT = StructType([StructField("score", DoubleType()), StructField("n_lines", LongType()), StructField("n_bad_lines", LongType())])

LETTER, UPPER, DIGIT, MARK = (np.zeros(256, bool) for _ in range(4))
UPPER[65:91] = True
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
DIGIT[48:58] = True
MARK[33:127] = ~(LETTER | DIGIT)[33:127]
STOP = np.zeros(256, bool)
STOP[[33, 46, 63]] = True


class Lines:
    """The non-empty lines of a slice of texts, with the features of each."""

    def __init__(self, strings: pa.Array):
        words = Words(strings)
        data = words.data
        self.starts, self.ends = runs(data != 10, words.offsets)
        self.bounds = np.searchsorted(self.starts, words.offsets)
        self.lengths = (self.ends - self.starts).astype(float)

        def count(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return (total[self.ends] - total[self.starts]).astype(float)

        first, last = np.searchsorted(words.starts, self.starts), np.searchsorted(words.starts, self.ends)
        n = np.maximum(last - first, 1).astype(float)

        def share(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
            return (total[last] - total[first]) / n

        h = words.hashes
        again = np.zeros(len(h), bool)
        again[1:] = h[1:] == h[:-1]
        every_other = np.zeros(len(h), bool)
        every_other[2:] = h[2:] == h[:-2]
        letters = np.maximum(count(LETTER[data]), 1)
        ends_marked = MARK[data[words.ends - 1]] if len(h) else np.zeros(0, bool)
        only_marks = ends_marked & (words.ends - words.starts == 1)
        doubled = np.zeros(len(h), bool)
        long = words.ends - words.starts > 1
        doubled[long] = MARK[data[words.ends[long] - 2]] & ends_marked[long]
        own = np.stack([
            np.log1p(self.lengths), np.log(n), np.minimum(self.lengths / n, 40) / 10, letters / self.lengths,
            count(UPPER[data]) / letters, count(DIGIT[data]) / self.lengths, count(MARK[data]) / self.lengths,
            share(again), share(every_other), share(ends_marked), share(only_marks), share(doubled),
            STOP[data[self.ends - 1]] if len(data) else np.zeros(0),
        ], 1)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        filled = np.diff(self.bounds) > 0
        before[self.bounds[:-1][filled]] = after[self.bounds[1:][filled] - 1] = 0
        self.features = np.concatenate([own, before, after, np.ones((len(own), 1))], 1)


def marginals(emission: np.ndarray, bounds: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability to be good, and the expected number of each pair of neighbouring labels.

    ``emission`` is the log-odds of good by the line's own features and
    ``change`` holds the log-weights of label pairs.  All texts advance
    together, a line at a time, so the steps are as many as the longest text
    has lines.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    starts, counts = bounds[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0) + 1), side="right")
    weight = np.stack([np.exp(-np.maximum(emission, 0)), np.exp(np.minimum(emission, 0))], 1)
    pair = np.exp(change - change.max())
    ahead, behind = np.empty_like(weight), np.ones_like(weight)
    for t, n in enumerate(active):
        at = starts[:n] + t
        ahead[at] = weight[at] * (ahead[at - 1] @ pair if t else 1)
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        back = (weight[at] * behind[at]) @ pair.T
        behind[at - 1] = back / back.sum(1, keepdims=True)
    both = ahead * behind
    good = both[:, 1] / both.sum(1)
    inner = np.ones(len(emission), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    joint = ahead[at - 1][:, :, None] * pair * (weight[at] * behind[at])[:, None, :]
    return good, (joint / np.maximum(joint.sum((1, 2), keepdims=True), 1e-300)).sum(0)


@dataclass
class QualityModel:
    weights: np.ndarray
    change: np.ndarray

    def score(self, strings: pa.Array) -> pa.Array:
        lines = Lines(strings)
        good, _ = marginals(lines.features @ self.weights, lines.bounds, self.change)
        total = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[lines.bounds])
        length = total(lines.lengths)
        score = np.where(length > 0, total(good * lines.lengths) / np.maximum(length, 1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(np.clip(score, 0, 1)), pa.array(np.diff(lines.bounds).astype(np.int64)), pa.array(total(good < 0.5).astype(np.int64))],
            names=RESULT.names)


def fit(sample: pa.Table, steps: int = 120, decay: float = 1e-3, odds: float = 3.0) -> QualityModel | None:
    """Fit on a table of ``text`` and ``label`` (0 or 1); None unless both occur.

    Every line takes the label of its text.  Both labels weigh alike in the
    fit; ``odds`` is how much likelier a good line is than a bad one where the
    model is used.
    """
    label = np.array([int(x) for x in sample["label"].to_pylist()], float)
    if len(set(label)) < 2:
        return None
    parts = [Lines(part) for _, part in slices(sample["text"].combine_chunks())]
    x = np.concatenate([p.features for p in parts])
    counts = np.concatenate([np.diff(p.bounds) for p in parts])
    bounds = np.concatenate([[0], np.cumsum(counts)])
    y = np.repeat(label, counts)
    share = y.mean()
    lines = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(y)
    middle, spread = x.mean(0), x.std(0) + 1e-6
    middle[-1], spread[-1] = 0, 1
    x = (x - middle) / spread
    inner = np.ones(len(y), bool)
    inner[bounds[:-1][counts > 0]] = False
    kept = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[kept - 1].astype(int), y[kept].astype(int)), 1)
    w, change = np.zeros(x.shape[1]), np.zeros((2, 2))
    mean, square = np.zeros(len(w) + 4), np.zeros(len(w) + 4)
    for step in range(1, steps + 1):  # Adam on the regularised log-likelihood
        good, pairs = marginals(x @ w, bounds, change)
        slope = np.concatenate([x.T @ (lines * (y - good)) - decay * w, ((seen - pairs) / len(y) - decay * change).ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, change = w + move[:-4], change + move[-4:].reshape(2, 2)
    w = w / spread
    w[-1] += np.log(odds) - w[:-1] @ middle[:-1]
    return QualityModel(w, change)


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", per_class: int = 1500) -> QualityModel | None:
    """Fit on about ``per_class`` good and as many bad documents of ``labels``."""
    return fit(labelled_texts(documents, labels.select(key, F.col(label).cast("string").alias("label")), per_class, key))


def score_quality(documents: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher is better), ``n_lines`` and ``n_bad_lines``, judged by the whole text.

    Null texts and texts without a line score 0.  Without a model (no labels
    of both kinds) every score is 0.  Input columns named like the new ones
    are replaced.
    """
    if model is None:
        return add_fields(documents, F.struct(F.lit(0.0).alias("score"), *[F.lit(0).cast("long").alias(c) for c in RESULT.names[1:]]), RESULT)
    return add_fields(documents, text_column(model.score, RESULT)(F.col(text)), RESULT)
