"""Toxicity scores from a gapped string kernel.

Strings are compared by the subsequences of three symbols that they share;
an occurrence that skips symbols counts less for each one skipped, up to two.
``id*iot`` and ``stuupid`` therefore stay close to the plain insults, and
letters spelled apart are read as one word.  A support vector machine on
Nyström landmarks separates insulting words from others.  Labels belong to
whole texts, so the fit looks for the sentence and word that make a toxic text
toxic (multiple-instance learning).  Since the kernel is a sum over
subsequences, machine and landmarks fold into one weight for each of them, and
a text costs six table look-ups a byte, whatever the number of landmarks.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sluice.llm.samples import labelled_texts
from sluice.llm.text_arrays import SPACE, add_fields, runs, slices, text_bytes, text_column

# 32 symbols: letters in lower case, one for all other ASCII characters, five for the bytes of all others.
MARK = 26
SYMBOL = np.full(256, MARK, np.int32)
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(26)
SYMBOL[128:] = 27 + np.arange(128) % 5

# Offsets of the second and third symbol; each symbol skipped multiplies the weight by DECAY.
STEPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
DECAY = 0.5
PAD = 4

RESULT = StructType([StructField("score", DoubleType()), StructField("worst_word", StringType())])


def subsequences(symbols: np.ndarray, blank: np.ndarray):
    """For each step, its weight and the subsequence at every position but the last few.

    Those that run across a blank, from one word into another, get the code 32**3.
    """
    n = len(symbols) - PAD
    first, across = symbols[:n] * 1024, np.zeros(n, bool)
    for skip in range(1, PAD):
        across = across | blank[skip: n + skip]
        for a, b in STEPS:
            if b == skip + 1:
                code = first + symbols[a: n + a] * 32 + symbols[b: n + b]
                code[across] = 32 ** 3
                yield DECAY ** (b - 2), code


class Strings:
    """The words of a slice of texts as symbols, each text followed by marks."""

    def __init__(self, strings: pa.Array):
        data, offsets = text_bytes(strings)
        keep = ~_between_single_letters(data, offsets)
        kept = np.concatenate([[0], np.cumsum(keep)])
        data, offsets = data[keep], kept[offsets]
        place = np.arange(len(data)) + PAD * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
        size = len(data) + PAD * len(offsets)
        self.symbols = np.full(size, MARK, np.int32)
        self.symbols[place] = SYMBOL[data]
        word = np.zeros(size, bool)
        word[place] = ~SPACE[data]
        self.blank = ~word
        self.raw = np.full(size, 32, np.uint8)
        self.raw[place] = data
        self.starts, self.ends = runs(word, np.zeros(1, np.int64))
        self.bounds = np.searchsorted(self.starts, offsets + PAD * np.arange(len(offsets)))
        self.scale = 1 / np.sqrt(self.ends - self.starts + 1.0)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The machine's value for every word, with the marks around it."""
        total = np.zeros(len(self.symbols) - PAD, np.float32)
        for decay, code in subsequences(self.symbols, self.blank):
            total += np.append(decay * weights, 0).astype(np.float32)[code]
        total = np.concatenate([[0.0], np.cumsum(total, dtype=np.float64)])
        return (total[np.minimum(self.ends, len(total) - 1)] - total[self.starts - 1]) * self.scale

    def words(self, which: np.ndarray) -> list[bytes]:
        return [self.raw[self.starts[i]: self.ends[i]].tobytes() for i in which]

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """The word of the highest score in each text, -1 in texts without a word."""
        best = np.full(len(self.bounds) - 1, -1)
        full = np.flatnonzero(np.diff(self.bounds))
        if len(full):
            top = np.maximum.reduceat(scores, self.bounds[full])
            hit = np.flatnonzero(scores == np.repeat(top, np.diff(self.bounds)[full]))
            text = np.searchsorted(self.bounds[1:], hit, side="right")
            best[text[::-1]] = hit[::-1]  # the first of equals
        return best


def _between_single_letters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Separators between two letters that both stand alone, as in ``i d i o t``."""
    out = np.zeros(len(data), bool)
    letter = SYMBOL[data] != MARK
    starts, ends = runs(letter, offsets)
    alone = np.zeros(len(data), bool)
    alone[starts[ends - starts == 1]] = True
    out[1:-1] = ~letter[1:-1] & alone[:-2] & alone[2:]
    out[offsets[:-1][offsets[:-1] < len(data)]] = out[offsets[1:][offsets[1:] > 0] - 1] = False
    return out


@dataclass
class ToxicityModel:
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, strings: pa.Array) -> pa.Array:
        text = Strings(strings)
        values = text.scores(self.weights)
        worst = text.worst(values)
        top = np.where(worst >= 0, values[worst] if len(values) else 0.0, -1.0)
        score = 1 / (1 + np.exp(-np.clip(self.slope * top + self.offset, -30, 30)))
        words = iter(text.words(worst[worst >= 0]))
        named = [next(words).decode("utf-8", "replace") if i >= 0 else None for i in worst]
        return pa.StructArray.from_arrays([pa.array(score, pa.float64()), pa.array(named, pa.string())], names=RESULT.names)


def _features(words: list[bytes]) -> np.ndarray:
    """A row of weighted subsequences for each word."""
    out = np.zeros((len(words), 32 ** 3), np.float32)
    for i, word in enumerate(words):
        padded = np.concatenate([[32], np.frombuffer(word, np.uint8), np.full(PAD, 32, np.uint8)])
        for decay, code in subsequences(SYMBOL[padded], SPACE[padded]):
            np.add.at(out[i], code[code < 32 ** 3], decay)
        out[i] /= np.sqrt(len(word) + 1.0)
    return out


def _machine(features: np.ndarray, target: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        inside = target * (features @ w) < 1
        x, c = features[inside], cost[inside][:, None]
        new = np.linalg.solve(x.T @ (x * c) + np.eye(len(w)), x.T @ (c[:, 0] * target[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def fit(sample: pa.Table, most_landmarks: int = 256, rounds: int = 5, cost: float = 10.0) -> ToxicityModel | None:
    """Fit on a table of ``text`` and ``label`` (0 or 1); None unless both occur."""
    toxic = np.array([int(x) for x in sample["label"].to_pylist()], bool)
    if toxic.all() or not toxic.any():
        return None
    parts = [(start, Strings(part)) for start, part in slices(sample["text"].combine_chunks())]
    seen = np.zeros((2, 32 ** 3))
    for start, text in parts:  # first guess: how much more frequent each subsequence is in toxic texts
        label = np.repeat(toxic[start: start + len(text.bounds) - 1], np.diff(text.bounds))
        at = np.searchsorted(text.starts, np.arange(len(text.symbols) - PAD), side="right") - 1
        of = label[np.maximum(at, 0)] if len(label) else np.zeros(len(at), bool)
        for decay, code in subsequences(text.symbols, text.blank):
            for k in (0, 1):
                seen[k] += decay * np.bincount(code[of == k], minlength=32 ** 3 + 1)[:-1]
    share = (seen + 2) / seen.sum(1, keepdims=True)
    weights = np.log(share[1] / share[0])
    weights[seen.sum(0) == 0] = 0
    harmless = Counter()  # in texts without toxicity, the words most like insults so far
    for _ in range(rounds):
        insults, plain = [], set()
        for start, text in parts:
            worst = text.worst(text.scores(weights))
            is_toxic = toxic[start: start + len(worst)]
            insults += text.words(worst[is_toxic & (worst >= 0)])
            harmless.update(text.words(worst[~is_toxic & (worst >= 0)]))
            others = np.flatnonzero(np.repeat(~is_toxic, np.diff(text.bounds)))
            plain.update(text.words(others[:: len(others) // 200 + 1]))
        often = Counter(insults)
        insult = sorted(often, key=lambda w: (-often[w], w))[:2000]
        other = sorted(harmless) + sorted(plain - set(harmless))
        written = insult + [w[:i] + b"*" + w[i:] for w in insult[:100] for i in range(1, len(w))]  # with a character put in
        marks = _features([*insult[: most_landmarks // 2], *other[:: 2 * len(other) // most_landmarks + 1]])
        values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
        useful = values > 1e-6 * values.max()
        shared = np.flatnonzero(marks.any(0))
        fold = np.zeros((marks.shape[1], useful.sum()))
        fold[shared] = marks[:, shared].T @ (vectors[:, useful] / np.sqrt(values[useful]))
        near = np.concatenate([_features(words[i: i + 256])[:, shared] @ fold[shared] for words in (written, other) for i in range(0, len(words), 256)])
        target = np.where(np.arange(len(near)) < len(written), 1.0, -1.0)
        weight = np.array([min(often.get(w, 1) + harmless.get(w, 0), 20) for w in [*written, *other]], float)
        flat = np.concatenate([near, np.ones((len(near), 1))], 1)
        w = _machine(flat, target, cost * weight)
        weights = fold @ w[:-1]
    top = np.full(len(toxic), -1.0)
    for start, text in parts:
        scores = text.scores(weights)
        worst = text.worst(scores)
        top[start: start + len(worst)] = np.where(worst >= 0, scores[worst] if len(scores) else 0, -1)
    slope, offset = _logistic(top, toxic)
    return ToxicityModel(weights.astype(np.float32), slope, offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn values into probabilities; both classes weigh alike."""
    weight = np.where(y, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    design, beta = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (weight * p * (1 - p))[:, None]) + 1e-4 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (weight * (y - p)) - 1e-4 * beta)
    return float(beta[0]), float(beta[1])


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "toxic", per_class: int = 1500) -> ToxicityModel | None:
    """Fit on about ``per_class`` toxic and as many other documents of ``labels``."""
    return fit(labelled_texts(documents, labels.select(key, F.col(label).cast("string").alias("label")), per_class, key))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1) and ``worst_word``, judged by the whole text.

    Null and empty texts score as texts without any insult.  Without a model
    (no labels of both kinds) every score is 0.  Input columns named like the
    new ones are replaced.
    """
    if model is None:
        return add_fields(documents, F.struct(F.lit(0.0).alias("score"), F.lit(None).cast("string").alias("worst_word")), RESULT)
    return add_fields(documents, text_column(model.score, RESULT)(F.col(text)), RESULT)
