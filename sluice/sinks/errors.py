"""The error dataset: rows that jobs reject, kept with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.errors import ERROR_COL
from sluice.session import scratch_path


def error_rows(rejects: DataFrame) -> DataFrame:
    """``(input, code, message, stage)`` of rejected rows; ``input`` holds their known fields as JSON."""
    fields = [F.col(f"`{c}`") for c in rejects.columns if c != ERROR_COL]
    return rejects.select(F.to_json(F.struct(*fields)).alias("input"), *[F.col(f"{ERROR_COL}.{p}").alias(p) for p in ("code", "message", "stage")])


def store_errors(spark: SparkSession, path: str | None, *rejects: DataFrame) -> str:
    """Append rejected rows to the error dataset at ``path`` (a new one if None), partitioned by stage.

    Rejects of a job that runs again are added again.
    """
    target = path or scratch_path(spark, "errors")
    reduce(DataFrame.unionByName, map(error_rows, rejects)).write.mode("append").partitionBy("stage").parquet(target)
    return target


def read_errors(spark: SparkSession, path: str) -> DataFrame:
    """The error dataset at ``path``; one without any rejects has no rows."""
    return spark.read.schema("input string, code int, message string, stage string").parquet(path)
