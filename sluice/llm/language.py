"""Language identification with a string kernel.

Two texts are compared by the blended-spectrum presence kernel: the number of
distinct n-grams of one to three symbols that both contain, divided by the
geometric mean of their own numbers.  Labelled texts serve as Nyström
landmarks, on which one ridge regression per language is fitted.  A slice of
documents is scored by two matrix products: presence by landmark, then
similarity by language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sluice.llm.samples import labelled_texts
from sluice.llm.text_arrays import add_fields, slices, text_bytes, text_column

UNDETERMINED = "und"
ORDERS = 3

# 64 symbols: letters in lower case, digits, blanks, marks, and 32 classes for the bytes of other characters.
SYMBOL = np.full(256, 28, np.int32)
SYMBOL[[9, 10, 11, 12, 13, 32]] = 26
SYMBOL[48:58] = 27
SYMBOL[65:91] = SYMBOL[97:123] = np.arange(26)
SYMBOL[128:] = 32 + np.arange(128) % 32

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = True

RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def _grams(data: np.ndarray, offsets: np.ndarray):
    """For each order, the code of the n-gram at every byte; -1 where it would leave its text."""
    symbols = SYMBOL[data]
    code, base = symbols, 0
    for n in range(1, ORDERS + 1):
        if n > 1:
            code = code * 64
            code[: len(data) - n + 1] += symbols[n - 1:]
        out = code + base
        for back in range(1, n):
            last = offsets[1:] - back
            out[last[last >= offsets[:-1]]] = -1
        yield out
        base += 64 ** n


@dataclass
class LanguageModel:
    """``column`` maps a gram's code to its column; ``landmarks`` has a row for each column."""

    languages: list[str]
    column: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    sharpness: float = 6.0

    def presence(self, strings: pa.Array) -> np.ndarray:
        data, offsets = text_bytes(strings)
        width = self.column.max() + 1
        found = np.zeros((len(strings), width), np.uint8)
        row = np.repeat(np.arange(len(strings), dtype=np.int64) * width, np.diff(offsets))
        for code in _grams(data, offsets):
            column = self.column[code]
            found.reshape(-1)[row + column] = 1
        return found[:, :-1].astype(np.float32)  # the last column gathers all other grams

    def similarity(self, presence: np.ndarray) -> np.ndarray:
        own = np.sqrt(np.maximum(presence.sum(1), 1))[:, None]
        return presence @ self.landmarks / own

    def margins(self, strings: pa.Array) -> np.ndarray:
        return self.similarity(self.presence(strings)) @ self.weights

    def predict(self, strings: pa.Array) -> pa.Array:
        margin = self.margins(strings)
        odds = np.exp(self.sharpness * (margin - margin.max(1, keepdims=True)))
        best = margin.argmax(1)
        score = 1 / odds.sum(1)
        written = has_letter(strings)
        names = np.array([*self.languages, UNDETERMINED], object)
        return pa.StructArray.from_arrays(
            [pa.array(names[np.where(written, best, len(self.languages))], pa.string()), pa.array(np.where(written, score, 0.0), pa.float64())],
            names=RESULT.names)


def has_letter(strings: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(strings)
    seen = np.concatenate([[0], np.cumsum(LETTER[data])])
    found = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(map(str.isalpha, strings[i].as_py()))
    return found


def fit(sample: pa.Table, landmarks_per_language: int = 48, most_landmarks: int = 2048, most_grams: int = 4096, ridge: float = 1e-2) -> LanguageModel | None:
    """Fit on a table of ``text`` and ``label``; None if it is empty.

    The first texts of each language are the landmarks, at least one for each
    and otherwise ``most_landmarks`` together.  The kernel counts the
    ``most_grams`` n-grams that the most landmarks contain.
    """
    texts, labels = sample["text"].combine_chunks(), np.array(sample["label"].to_pylist(), object)
    if not len(labels):
        return None
    languages = sorted(set(labels))
    landmarks_per_language = max(1, min(landmarks_per_language, most_landmarks // len(languages)))
    chosen = np.sort(np.concatenate([np.flatnonzero(labels == x)[:landmarks_per_language] for x in languages]))
    held = np.zeros(sum(64 ** n for n in range(1, ORDERS + 1)) + 1, np.int32)
    marks = texts.take(pa.array(chosen))
    for _, one in slices(marks, 1):
        codes = np.unique(np.concatenate(list(_grams(*text_bytes(one)))))
        held[codes[codes >= 0]] += 1
    kept = np.sort(np.argsort(-held, kind="stable")[:most_grams])
    kept = kept[held[kept] > 0]
    column = np.full(len(held), len(kept), np.int32)  # the code -1 reads the last entry
    column[kept] = np.arange(len(kept))
    column[-1] = len(kept)
    model = LanguageModel(languages, column, np.zeros((0, 0)), np.zeros((0, 0)))
    model.landmarks = np.ascontiguousarray(model.presence(marks).T)
    model.landmarks /= np.sqrt(np.maximum(model.landmarks.sum(0), 1))
    among = model.similarity(model.presence(marks)).astype(np.float64)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    useful = values > 1e-6 * values.max()
    whiten = vectors[:, useful] / np.sqrt(values[useful])
    features = np.concatenate([model.similarity(model.presence(part)) for _, part in slices(texts)]) @ whiten
    target = np.where(labels[:, None] == np.array(languages, object)[None], 1.0, -1.0)
    weight = 1 / np.array([(labels == x).sum() for x in labels])[:, None]  # each language counts alike
    inner = features.T @ (features * weight) + ridge * np.eye(features.shape[1]) / features.shape[1]
    model.weights = (whiten @ np.linalg.solve(inner, features.T @ (target * weight))).astype(np.float32)
    return model


def learn(documents: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "lang", per_language: int = 600) -> LanguageModel | None:
    """Fit on about ``per_language`` documents of every language in ``labels``."""
    return fit(labelled_texts(documents, labels.select(key, F.col(label).alias("label")), per_language, key))


def identify(documents: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1), judged by the whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if there was nothing to learn from.  Input columns named like
    the new ones are replaced.
    """
    if model is None:
        nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
        return add_fields(documents, nothing, RESULT)
    return add_fields(documents, text_column(model.predict, RESULT)(F.col(text)), RESULT)
