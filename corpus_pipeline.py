"""Turns raw documents into packed training sequences.

``run`` applies the stages to the documents of a folder.  Each stage takes
what the one before it kept, is written as Parquet and read again, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import language, mixing, near_duplicates, packing, secrets
from sluice.llm.queries import word_vocabulary
from sluice.session import load_table, scratch_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts, numbers, mere punctuation.

    The score doesn't count: it is shared among all languages, so it is low
    for short texts and close languages, and falls with every language added.
    """
    found = language.identify(docs.withColumn("_own", F.struct("*")), language.learn(docs, docs))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("_own.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    found = secrets.find_secrets(docs.select(F.struct("*").alias("_own"), "text"), redact=True)
    new = {"text": F.col("redacted"), "n_chars": F.char_length("redacted").cast("long")}
    return found.select(*[new.get(c, F.col(f"_own.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its share of words."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 4096, one row for each piece of a document."""
    return packing.pack(docs, word_vocabulary(), with_ids=True)


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
