"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import scratch_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows as written to a new shared folder, so later steps and lost executors don't compute them again."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _to_least(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The least ``m`` of every ``a`` and its neighbours ``b``, alone and beside each link."""
    least = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return least, links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the links ``a``, ``b``.

    Alternates between linking each node's larger neighbours and its smaller
    ones to the least neighbour until nothing changes; each round costs two
    shuffles of the links, and the number of rounds grows with the logarithm
    of the longest path.  Links of a node with itself are fine.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _, near = _to_least(both)
        larger = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least, near = _to_least(larger)
        smaller = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        links = saved(smaller.where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.coalesce(F.bit_xor(F.xxhash64("b", "a")), F.lit(0))).first()
        if state == before:
            break
        before = state
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
