"""Catalog table sink: insert into an existing table by its column order."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_into_table(df: DataFrame, table: str, static_partitions: Mapping[str, object] | None = None) -> None:
    """Append rows to an existing catalog table.

    Fails when the table does not exist.  Columns are matched by name and
    reordered to the table's order; partition columns given in
    ``static_partitions`` are set to those values, the others are taken from
    the data (a NULL value lands in the default partition).
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table!r} does not exist")
    target = [c.name for c in spark.catalog.listColumns(table)]
    staged = df
    for col, value in (static_partitions or {}).items():
        staged = staged.withColumn(col, F.lit(value))
    missing = [c for c in target if c not in staged.columns]
    if missing:
        raise ValueError(f"input lacks table columns {missing}")
    staged.select(*target).write.insertInto(table)
