"""Importance resampling: draw the documents that look most like a set of target texts.

Texts are split into words by an untrained tokenizer rule.  Single words and
runs of words are hashed into buckets; a bucket's gain says how much commoner
it is in the target texts than in the documents.  A document weighs the mean
gain of its features, and random noise added to the weights (one Gumbel draw a
document) turns the highest scores into a random draw without replacement in
proportion to importance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from sluice.llm.text_arrays import text_column
from sluice.session import scratch_path

# Applied to text whose A-Z are lower-cased: digits, small letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN_WORDS = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Characters that the tokenizer sees at once; longer texts are cut between words.
PART = 1 << 17


class FeatureBuckets:
    """Turns texts into the bucket numbers of their features, as 16-bit integers in bytes."""

    def __init__(self, buckets: int, longest: int):
        if not 0 < buckets <= 1 << 16:
            raise ValueError("bucket numbers take 16 bits")
        self.buckets, self.longest, self.splitter = buckets, longest, None

    def words(self, text: str) -> Iterator[bytes]:
        if self.splitter is None:  # made in the task that uses it
            self.splitter = pre_tokenizers.Split(Regex(WORD), behavior="removed", invert=True)
        at = 0
        while at < len(text):
            cut = BETWEEN_WORDS.search(text, at + PART)
            end = cut.start() if cut else len(text)
            part = text[at:end]
            split, data = PreTokenizedString(part), part.encode()
            self.splitter.pre_tokenize(split)
            yield from [data[start:stop] for _, (start, stop), _ in split.get_splits("original", "byte")]
            at = end

    def features(self, text: str) -> bytes:
        words = list(self.words(text))
        runs = list(map(crc32, words))
        found = runs.copy()
        # The checksum of a longer run goes on from that of the run without its last word.
        for size in range(1, self.longest):
            runs = list(map(crc32, words[size:], map(crc32, repeat(b" "), runs)))
            found += runs
        return (np.array(found, np.int64) % self.buckets).astype("<u2").tobytes()

    def __call__(self, strings: pa.Array) -> pa.Array:
        return pa.array([self.features(text) if text else b"" for text in pc.ascii_lower(strings).to_pylist()], pa.binary())


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``features``."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u2"), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares, with one added to every count."""
    above, below = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * above / ((s + 1.0) * below))) for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def mean_gain(features: Column, gains: np.ndarray) -> Column:
    """The mean gain of a document's features, rounded down; 0 without features."""

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [np.frombuffer(value.as_buffer(), "<u2") for value in batch]
            yield pa.array([int(gains[x].sum()) // len(x) if len(x) else 0 for x in found], pa.int64())

    weigh.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weigh, LongType())(features)


def noise(key: str, seed: int) -> Column:
    """A Gumbel draw in thousandths, fixed by the seed and the key."""
    drawn = F.conv(F.left(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256), F.lit(8)), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def rank_scores(scored: DataFrame, key: str, takes_part: Column, percent: int) -> DataFrame:
    """Append ``rank`` to the highest scores: ``percent`` of the rows that take part; null elsewhere.

    Scores are whole thousandths, so their counts make a small table.  It says
    how many rows lie above each score; only rows of one score are sorted.
    """
    counts = scored.where(takes_part).groupBy("score").agg(F.count("*").alias("n"))
    # One row for every distinct score, some tens of thousands at any size of input.
    every = Window.orderBy(F.desc("score"))
    above = counts.select("score", (F.sum("n").over(every) - F.col("n")).alias("above"), F.sum("n").over(Window.partitionBy()).alias("all"))
    within = F.row_number().over(Window.partitionBy("score", "in_draw").orderBy(key))
    placed = scored.withColumn("in_draw", takes_part).join(F.broadcast(above), "score", "left").withColumn("rank", (F.col("above") + within).cast("long"))
    drawn = F.col("in_draw") & (F.col("rank") <= F.floor(F.col("all") * percent / 100))
    return placed.withColumn("rank", F.when(drawn, F.col("rank"))).drop("in_draw", "above", "all")


def draw(documents: DataFrame, target: DataFrame, percent: int = 25, key: str = "doc_id", text: str = "text", target_text: str = "text",
         buckets: int = 10_000, longest: int = 2, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Score every document for its likeness to the target texts and draw the highest scores.

    Returns one row a document: ``key``, ``n_features`` (words and runs of up
    to ``longest`` words), ``weight``, ``score`` and ``rank``, which is null
    for documents that were not drawn.  ``percent`` of the documents with
    ``least_words`` words or more are drawn; ties go to the smaller key.  Null
    and empty texts have no features, weigh 0 and are never drawn; empty
    tables give empty results.
    """
    spark = documents.sparkSession
    number = text_column(FeatureBuckets(buckets, longest), BinaryType())
    path = scratch_path(spark, "features")
    documents.select(F.col(key), number(F.col(text)).alias("features")).write.parquet(path)
    features = spark.read.parquet(path)
    gains = bucket_gains(histogram(features, buckets), histogram(target.select(number(F.col(target_text)).alias("features")), buckets))
    path = scratch_path(spark, "scores")
    (features.select(key, (F.octet_length("features") / 2).cast("long").alias("n_features"), mean_gain(F.col("features"), gains).alias("weight"))
     .withColumn("score", F.col("weight") + noise(key, seed)).write.parquet(path))
    # A text of n words has n features of one word, n - 1 of two, and so on.
    least_features = sum(max(0, least_words - size) for size in range(longest))
    return rank_scores(spark.read.parquet(path), key, F.col("n_features") >= least_features, percent).select(key, "n_features", "weight", "score", "rank")


def resample(documents: DataFrame, target: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; keys must be unique.  For ``options`` see ``draw``."""
    drawn = draw(documents, target, key=key, **options).where("rank is not null").select(key)
    return documents.join(drawn, key, "left_semi")
