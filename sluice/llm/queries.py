"""The corpus operators applied to a folder of tables, with production parameters.

Each query reads whole tables and returns one row per document, vector pair or
piece.  Where a model is learned, the rows set aside for judging it
(``held_out``) are chosen by a checksum of the document's id.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    fingerprints, language, mixing, near_duplicates, packing, page_text, passages, quality, resampling, secrets, toxicity, vector_search)
from sluice.session import load_table


def _held_out(parts: int, part: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    model = toxicity.learn(documents, labels.where(~_held_out(5, 0)))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_word")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    documents, labels = load_table(spark, folder, "documents"), load_table(spark, folder, "labels")
    model = quality.learn(documents, labels.where(~_held_out(4, 2)))
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_lines", "n_bad_lines")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind and a digest of the places of the base kinds."""
    found = secrets.find_secrets(load_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(secrets.BASE_KINDS))
    return found.select("doc_id", *map(count, secrets.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes from every document."""
    planned = mixing.plan_mix(load_table(spark, folder, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited version keeps the first half of a document and goes on with the
    beginning of the next one, in descending order of ids.
    """
    documents = load_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = fingerprints.add_fingerprint(documents, "text", "mark")
    paired = fingerprints.with_next(printed, "doc_id", ["text", "mark"]).withColumn("n_chars", F.char_length("text").cast("long"))
    replaced = F.floor(F.col("n_chars") / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - replaced), F.substring("next_text", F.lit(1), replaced)))
    both = fingerprints.add_fingerprint(edited.drop("text", "next_text"), "edited", "edited_mark")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprints.printed("mark").alias("fingerprint"),
        fingerprints.printed("edited_mark").alias("edited_fingerprint"), fingerprints.likeness("mark", "edited_mark").alias("near_edited"),
        fingerprints.likeness("mark", "next_mark").alias("near_next"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return vector_search.search(load_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document loses as parts of repeated passages, and a digest of the rest."""
    found = passages.remove_repeats(load_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(load_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = load_table(spark, folder, "documents")
    model = language.learn(documents, documents.where(~_held_out(5, 0)))
    return language.identify(documents, model).select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score")


def word_vocabulary(folder: str | None = None) -> str:
    """The tokenizer definition used for packing, from ``folder`` or ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 4096 tokens."""
    return packing.pack(load_table(spark, folder, "documents"), word_vocabulary()).drop("ids")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    extracted = page_text.add_main_text(load_table(spark, folder, "pages"))
    return extracted.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter drawn by it."""
    return resampling.draw(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
