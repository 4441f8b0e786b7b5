"""Mixing sources of documents to target weights.

Sizes are added up per source and turned into repetition rates; every document
is then repeated by the whole part of its source's rate, and once more with the
fraction as probability, drawn by a seeded hash so that reruns agree.  A source
of few or very unequal documents can miss its target by chance, so each source
uses the one of several seeds whose draws come nearest.  Only one row a source
is ever gathered; documents are not shuffled, whatever the size of the largest
source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import checkpoint_root, scratch_path

# Up to so many sources their rates are broadcast; beyond, the join decides from its inputs' sizes.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Runs of characters other than space and ``\\t\\n\\v\\f\\r``; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixing_rates(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``target`` and ``rate`` for each ``source`` with its ``source_size``.

    Sources in ascending order, null last, take the weights in turn and share
    the sum of all sizes.  A target stops at ``most`` times its source's size;
    what it leaves is shared by the others in the same way.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    by_limit = Window.orderBy("_full_at", "_place")
    left = F.col("_all") - F.coalesce(F.sum("_limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return (sizes
            .withColumn("_place", place)
            .withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_place") - 1) % len(weights) + 1))
            .withColumn("_limit", F.col("source_size") * float(most))
            .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
            .withColumn("_all", F.sum("source_size").over(everything).cast("double"))
            # A source is full if the level that all remaining ones would reach is above its own limit.
            .withColumn("_full", F.col("_full_at") * F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)) <= left)
            .withColumn("_level", (F.col("_all") - F.sum(F.when(F.col("_full"), F.col("_limit")).otherwise(0.0)).over(everything))
                        / F.nullif(F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_weight"))).over(everything), F.lit(0.0)))
            .withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_level") * F.col("_weight")))
            .select("source", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")))


def nearest_seeds(sized: DataFrame, rates: DataFrame, seeds: int) -> DataFrame:
    """``rates`` with the ``seed`` whose draws bring each source nearest to its target."""
    taken = [F.sum(F.col("size") * copies(F.lit(seed))).alias(f"taken_{seed}") for seed in range(seeds)]
    totals = sized.join(rates, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source").agg(*taken)
    missed = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{seed}") - F.col("target")).alias("by"), F.lit(seed).alias("seed")) for seed in range(seeds)]))
    totals = totals.withColumnRenamed("_source", "_found")
    return rates.join(totals, F.col("_source").eqNullSafe(F.col("_found")), "left").withColumn("seed", F.coalesce(missed["seed"], F.lit(0))).select(*rates.columns, "seed")


def copies(seed: Column) -> Column:
    """The whole part of ``rate``, and one more with its fraction as probability, by a hash of ``seed`` and ``_draw``."""
    draw = F.pmod(F.xxhash64(seed, F.col("_draw")), F.lit(1 << 53)) / float(1 << 53)
    return F.when(F.col("size") > 0, (F.floor("rate") + (draw < F.col("rate") - F.floor("rate")).cast("int")).cast("int")).otherwise(0)


def plan_mix(documents: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0, source: str = "source",
             text: str = "text", key: str = "doc_id", seeds: int = 64) -> DataFrame:
    """Append ``size``, ``source_size``, ``target``, ``rate`` and ``copies``.

    Documents without a source form a source of their own; documents without
    words are never repeated.  Rows that agree in ``key`` and text share one
    draw; ``seeds`` draws are tried for each source.  Input columns named like the new ones are replaced.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    new = ["size", "source_size", "target", "rate", "copies"]
    documents = documents.drop(*[c for c in documents.columns if c.lower() in new])
    size, draw = word_count(F.col(text)).alias("size"), F.xxhash64(F.col(key), F.col(text)).alias("_draw")
    path = scratch_path(spark, "sizes")
    documents.select(F.col(source).alias("source"), size, draw).write.parquet(path)
    sized = spark.read.parquet(path)
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = mixing_rates(sizes, weights, most).checkpoint().withColumnRenamed("source", "_source")
    few = rates.count() <= BROADCAST_SOURCES
    rates = nearest_seeds(sized, F.broadcast(rates) if few else rates, seeds).checkpoint()
    return (documents.select("*", size, draw)
            .join(F.broadcast(rates) if few else rates, F.col(source).eqNullSafe(F.col("_source")), "left")
            .withColumn("copies", copies(F.col("seed"))).drop("_source", "_draw", "seed"))


def mix(documents: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The mixture itself: each document as often as ``plan_mix`` says, with its own columns."""
    rows = documents.select(F.struct("*").alias("_own"), F.col(source).alias("source"), F.col(text).alias("text"), F.col(key).alias("doc_id"))
    planned = plan_mix(rows, **options).where("copies > 0")
    return planned.select("_own", F.explode(F.sequence(F.lit(1), "copies"))).select("_own.*")
