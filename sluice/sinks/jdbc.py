"""Relational database sink and source through Spark's JDBC data source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_query(spark: SparkSession, url: str, query: str, split_column: str | None = None,
               bounding_query: str | None = None, num_splits: int = 1,
               properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``query`` in parallel range splits on ``split_column``.

    The bounding query (``SELECT min(c), max(c) ...``) runs first; its two
    values become the split bounds, so the union of the splits holds every
    row exactly once.  One split needs no column or bounds.
    """
    props = dict(properties or {})
    table = f"({query}) q"
    if num_splits <= 1 or split_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if bounding_query is None:
        raise ValueError("parallel splits need a bounding query")
    lo, hi = spark.read.jdbc(url, f"({bounding_query}) b", properties=props).first()
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_splits, properties=props)


def write_table(df: DataFrame, url: str, table: str, columns: Sequence[str],
                millis_to_timestamp: Sequence[str] = (), properties: Mapping[str, str] | None = None) -> None:
    """Append the listed columns to an existing table; epoch-millisecond
    columns named in ``millis_to_timestamp`` are stored as timestamps."""
    props = dict(properties or {})
    # appending through JDBC would create a missing table; the target must already exist
    df.sparkSession.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=props).schema
    out = df.select(*[F.timestamp_millis(F.col(c)).alias(c) if c in millis_to_timestamp else F.col(c)
                      for c in columns])
    out.write.mode("append").jdbc(url, table, properties=props)
