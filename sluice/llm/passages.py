"""Removal of passages that occur more than once in a corpus.

Passages that many documents share are found in a bounded sample and become
reference shards, each a suffix automaton that is broadcast.  Every document
streams through them; where the matching statistic reaches the threshold, the
words belong to a known repeat.  This takes the widely shared passages out of
all later shuffles.  The windows that no shard knows are compared across the
corpus by their hashes, first by one anchor for each run of windows and then,
where an anchor repeats, window by window, so nothing is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from sluice.llm.components import saved
from sluice.llm.text_arrays import Words, add_fields, slices, text_column

# Words in the anchor of a window.
ANCHOR = 8

# Documents of the sample, how many of them must share a window, and the bounds of the shards made of such windows.
SAMPLE_DOCUMENTS, SHARED_BY, SHARD_WORDS, MOST_SHARDS = 4000, 8, 20_000, 4

# Numbers that may be broadcast to bring findings back to their documents; more are joined by a shuffle.
BROADCAST_VALUES = 4_000_000

RESULT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())])
WINDOWS = StructType([StructField("start", IntegerType()), StructField("window", LongType())])


class SuffixAutomaton:
    """All passages of a reference shard, as sequences of word hashes."""

    def __init__(self, passages: list[list[int]]):
        self.step, self.link, self.length = [{}], [-1], [0]
        last = 0
        for number, passage in enumerate(passages):
            for word in [*passage, -1 - number]:  # a mark of its own ends each passage
                last = self._extend(last, word)

    def _new(self, length: int, step: dict, link: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _extend(self, last: int, word: int) -> int:
        here, state = self._new(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = here
            state = self.link[state]
        if state >= 0:
            after = self.step[state][word]
            if self.length[after] != self.length[state] + 1:
                split = self._new(self.length[state] + 1, dict(self.step[after]), self.link[after])
                while state >= 0 and self.step[state].get(word) == after:
                    self.step[state][word] = split
                    state = self.link[state]
                self.link[after] = after = split
            self.link[here] = after
        return here

    def matching(self, words: list[int]) -> np.ndarray:
        """For each word, the length of the longest match with a passage that ends there."""
        out, state, length = np.zeros(len(words), np.int64), 0, 0
        for i, word in enumerate(words):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            out[i] = length
        return out


class Passages:
    """The windows of ``size`` words in a slice of texts, and which of them the shards know."""

    def __init__(self, strings: pa.Array, size: int, shards: list[SuffixAutomaton], vocabulary: np.ndarray):
        self.words = words = Words(strings)
        self.size = size
        self.hashes, self.bounds = words.windows(size)
        self.known = np.zeros(len(self.hashes), bool)
        if not shards or not len(self.hashes):
            return
        at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
        absent = np.concatenate([[0], np.cumsum(vocabulary[at] != words.hashes)])
        first = self.first_words()
        maybe = np.flatnonzero(absent[first + size] == absent[first])  # only words that shards hold
        for run in np.split(maybe, np.flatnonzero(np.diff(first[maybe]) != 1) + 1) if len(maybe) else []:
            begin = first[run[0]]
            sequence = words.hashes[begin: first[run[-1]] + size].tolist()
            for shard in shards:
                self.known[run] |= shard.matching(sequence)[size - 1:] >= size

    def first_words(self) -> np.ndarray:
        return np.arange(len(self.hashes)) + np.repeat(self.words.bounds[:-1] - self.bounds[:-1], np.diff(self.bounds))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window, the least hash of ANCHOR words in it, and where its first occurrence lies."""
        grams, gram_bounds = self.words.windows(ANCHOR)
        width = self.size - ANCHOR + 1
        # The place breaks ties, so equal windows have their anchor at the same offset.
        least = (grams & ~np.uint64(2 ** 24 - 1)) | (np.arange(len(grams), dtype=np.uint64) & np.uint64(2 ** 24 - 1))
        span = 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0]
            span *= 2
        if width > span:
            least = np.minimum(least[: len(least) - width + span], least[width - span:]) if len(least) > width - span else least[:0]
        start = np.arange(len(self.hashes)) + np.repeat(gram_bounds[:-1] - self.bounds[:-1], np.diff(self.bounds))
        place = start + ((least[start] - start.astype(np.uint64)) & np.uint64(2 ** 24 - 1)).astype(np.int64)
        return grams[place], place


def _lists(values: np.ndarray, rows: np.ndarray, count: int) -> pa.ListArray:
    bounds = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), values)


class PassageFinder:
    """The three steps that look at texts; each works on a slice of them."""

    def __init__(self, size: int, shards: list[SuffixAutomaton], vocabulary: np.ndarray):
        self.size, self.shards, self.vocabulary = size, shards, vocabulary

    def _passages(self, strings: pa.Array) -> tuple[Passages, np.ndarray]:
        found = Passages(strings, self.size, self.shards, self.vocabulary)
        return found, np.repeat(np.arange(len(strings)), np.diff(found.bounds))

    def anchors(self, strings: pa.Array) -> pa.Array:
        """The anchors of all windows that no shard knows, one for each place."""
        found, text = self._passages(strings)
        if not len(text):
            return pa.array([[]] * len(strings), pa.list_(pa.int64()))
        value, place = found.anchors()
        open_ = np.flatnonzero(~found.known)
        open_ = open_[np.diff(place[open_], prepend=-1) != 0]
        return _lists(pa.array(value[open_].view(np.int64)), text[open_], len(strings))

    def windows(self, strings: pa.Array, repeated: pa.Array) -> pa.Array:
        """The unknown windows whose anchor is among ``repeated``."""
        found, text = self._passages(strings)
        if not len(text):
            return pa.array([[]] * len(strings), pa.list_(pa.struct([("start", pa.int32()), ("window", pa.int64())])))
        value, _ = found.anchors()
        wanted = np.unique(repeated.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
        at = np.minimum(np.searchsorted(wanted, value.view(np.int64)), max(len(wanted) - 1, 0))
        hit = np.flatnonzero(~found.known & (wanted[at] == value.view(np.int64))) if len(wanted) else np.zeros(0, np.int64)
        start = (hit - found.bounds[text[hit]]).astype(np.int32)
        return _lists(pa.StructArray.from_arrays([pa.array(start), pa.array(found.hashes[hit].view(np.int64))], names=WINDOWS.names), text[hit], len(strings))

    def remove(self, strings: pa.Array, starts: pa.Array) -> pa.Array:
        """The texts without the words of repeated windows."""
        found, _ = self._passages(strings)
        counts, removed, kept = found.words.counts, [], []
        for i, (text, more) in enumerate(zip(strings.cast(pa.binary()).to_pylist(), starts)):
            words = (text or b"").split()  # of bytes, so only at the blanks that part words here
            own = np.flatnonzero(found.known[found.bounds[i]: found.bounds[i + 1]])
            gone = np.zeros(len(words) + 1, np.int64)
            for begin in (own, more.values.to_numpy() if more.is_valid else own[:0]):
                np.add.at(gone, begin, 1)
                np.add.at(gone, begin + self.size, -1)
            stay = np.cumsum(gone[:-1]) == 0
            removed.append(len(words) - int(stay.sum()))
            kept.append(b" ".join(words if not removed[-1] else [words[j] for j in np.flatnonzero(stay)]).decode())
        return pa.StructArray.from_arrays([pa.array(counts.astype(np.int64)), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=RESULT.names)


def reference_shards(documents: DataFrame, text: str, size: int) -> tuple[list[SuffixAutomaton], np.ndarray]:
    """Automata of the passages that a sample's documents share most, and the hashes of their words.

    At most SAMPLE_DOCUMENTS * 2 texts reach the driver, and at most
    MOST_SHARDS * SHARD_WORDS words the executors, whatever the corpus.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(documents.count(), 1))
    drawn = documents.where(F.pmod(F.xxhash64("_row"), F.lit(1_000_000)) / 1e6 < share).select(text).limit(2 * SAMPLE_DOCUMENTS).toArrow()
    parts = [Passages(part, size, [], np.zeros(0, np.uint64)) for _, part in slices(drawn[text].combine_chunks())]
    values, counts = np.unique(np.concatenate([p.hashes for p in parts] or [np.zeros(0, np.uint64)]), return_counts=True)
    often = dict(zip(values[counts >= SHARED_BY].tolist(), counts[counts >= SHARED_BY].tolist()))
    passages: dict[tuple, int] = {}
    for part in parts:
        first, hot = part.first_words(), np.flatnonzero(np.isin(part.hashes, values[counts >= SHARED_BY]))
        for run in np.split(hot, np.flatnonzero(np.diff(first[hot]) != 1) + 1) if len(hot) else []:
            passages.setdefault(tuple(part.words.hashes[first[run[0]]: first[run[-1]] + size].tolist()), often[int(part.hashes[run[0]])])
    shards, held = [[]], set()
    for passage in sorted(passages, key=lambda p: (-passages[p], p)):
        if sum(map(len, shards[-1])) + len(passage) > SHARD_WORDS:
            if len(shards) == MOST_SHARDS:
                break
            shards.append([])
        shards[-1].append(list(passage))
        held.update(passage)
    return [SuffixAutomaton(s) for s in shards if s], np.array(sorted(held), np.uint64)


def _repeated(rows: DataFrame, value: str) -> DataFrame:
    return rows.withColumn("_times", F.count("*").over(Window.partitionBy(value))).where("_times > 1").drop("_times")


def _beside(documents: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Bring lists of findings back to their documents."""
    found = saved(found, "findings")
    total = found.agg(F.coalesce(F.sum(F.size("_found") + 2), F.lit(0))).first()[0]
    return documents.join(F.broadcast(found) if total <= BROADCAST_VALUES else found, "_row", how)


def remove_repeats(documents: DataFrame, size: int = 35, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Append ``n_words``, ``n_removed`` and ``kept``, the text without its repeated passages.

    A word goes if it lies in a window of ``size`` words that also starts
    somewhere else, in the same or another document; all occurrences go.
    Windows are judged on the input.  The words kept are joined by single
    spaces.  Null texts have no words.  Rows that repeat count as documents of
    their own, so all their windows are repeats.  Windows are told apart by
    64-bit hashes.  Input columns named like the new ones are replaced.
    """
    rows = documents.withColumn("_row", F.xxhash64(key, text))
    shards, vocabulary = reference_shards(rows, text, size)
    finder = PassageFinder(size, shards, vocabulary)
    anchors = text_column(finder.anchors, ArrayType(LongType()))
    seen = rows.select("_row", F.explode(anchors(F.col(text))).alias("anchor"))
    shared = _repeated(seen, "anchor").groupBy("_row").agg(F.collect_set("anchor").alias("_found"))

    def both(step, kind):
        def over(texts: pa.Array, found: pa.Array) -> pa.Array:
            parts = [step(part, found.slice(at, len(part))) for at, part in slices(texts)]
            return pa.concat_arrays(parts) if parts else step(texts, found)

        over.__annotations__ = {"texts": pa.Array, "found": pa.Array, "return": pa.Array}
        return F.arrow_udf(over, kind)

    listed = both(finder.windows, ArrayType(WINDOWS))
    windows = (_beside(rows.select("_row", F.col(text).alias("_text")), shared, "inner")
               .select("_row", F.explode(listed("_text", "_found")).alias("w")).select("_row", "w.*"))
    starts = _repeated(windows, "window").groupBy("_row").agg(F.collect_set("start").alias("_found"))
    return add_fields(_beside(rows, starts, "left"), both(finder.remove, RESULT)(F.col(text), F.col("_found")), RESULT).drop("_row", "_found")
