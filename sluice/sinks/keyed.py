"""Keyed tables on plain files: upserts, key-value tables and wide-column cells.

A keyed table lies in hash buckets (see ``sinks.buckets``).  An upsert replaces
the rows whose key appears in the batch (whole-row replacement, NULL fields
included) and stores only the buckets it touches, so readers never see a
half-written table and a failed run leaves the previous version current.  On a
catalog with row-level updates the same merge is a ``MERGE INTO``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.errors import ERROR_COL, error_struct, split
from sluice.operators.reshape import bytes_error, from_bytes, to_bytes
from sluice.sinks.buckets import BucketedTable
from sluice.sinks.documents import latest_per_key


def reject_null_keys(df: DataFrame, keys: Sequence[str], stage: str = "upsert") -> tuple[DataFrame, DataFrame]:
    """``(rows with every key set, rows with a NULL key and _error)``."""
    cond = None
    for k in keys:
        c = F.col(f"`{k}`").isNull()
        cond = c if cond is None else cond | c
    return split(df.withColumn(ERROR_COL, F.when(cond, error_struct(31, "NULL key", stage))))


def merge_latest(base: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Base rows whose key has no change, plus the last change per key (whole rows)."""
    latest = latest_per_key(changes.select(*columns, *[o for o in order_by if o not in columns]), list(keys),
                            order_by).select(*columns)
    kept = base.select(*columns).join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest)


def upsert(spark: SparkSession, base: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str],
           table_path: str, columns: Sequence[str], buckets: int = 32) -> DataFrame:
    """Merge ``changes`` into the table by key; returns the table as it is now.

    ``base`` is what a table that was never written starts from.  Later writes
    store only the buckets that their keys fall in.  ``buckets`` is fixed by the
    first write; choose more for large tables (see ``BucketedTable``).
    """
    good, _rejects = reject_null_keys(changes, keys)
    table = BucketedTable(spark, table_path, keys, base.select(*columns).schema, buckets)
    if table.versions():
        table.replace(latest_per_key(good, list(keys), order_by))
    else:
        table.replace(merge_latest(base, good, keys, order_by, columns))
    return table.read()


def key_value_rows(df: DataFrame, key_col: str, value_col: str, order_by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(key bytes, value bytes)`` per distinct key, the last put by ``order_by`` winning;
    rows with a NULL key are rejected."""
    good, rejects = reject_null_keys(df, [key_col], "put")
    row = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order_by)], F.col(value_col).alias("_v"))
    latest = good.groupBy(F.col(key_col).alias("_k")).agg(F.max(row)["_v"].alias("_v"))
    out = latest.select(to_bytes(F.col("_k"), "string").alias("key"), to_bytes(F.col("_v"), "string").alias("value"))
    return out, rejects


def rows_to_cells(df: DataFrame, row_key: str, family: str, fields: Mapping[str, str]) -> DataFrame:
    """One ``(row_key, family, qualifier, value)`` byte cell per non-NULL field.

    ``fields`` maps field names to their simple types (for the byte layout);
    the row key is written as text.
    """
    cells = [F.struct(F.lit(name).alias("qualifier"), to_bytes(F.col(f"`{name}`"), dtype).alias("value"))
             for name, dtype in fields.items()]
    exploded = df.select(F.col(f"`{row_key}`").cast("string").alias("row_key"),
                         F.explode(F.array(*cells)).alias("_c"))
    return exploded.where(F.col("_c.value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), F.col("_c.qualifier").alias("qualifier"),
        F.col("_c.value").alias("value"))


def cells_to_rows(cells: DataFrame, family: str, schema: Mapping[str, str], value_col: str = "value",
                  version_col: str | None = None, stage: str = "cells_to_rows") -> tuple[DataFrame, DataFrame]:
    """Typed rows from one family's byte cells: one row per row key.

    Per qualifier the newest cell wins (greatest ``version_col``, ties to the
    greatest bytes).  A missing cell gives NULL, and so does a cell whose
    bytes do not fit the type; those cells are also returned as rejects.
    """
    fam = cells.where(F.col("family") == family)
    order = [F.col(version_col)] if version_col else []
    cols = []
    for q in schema:
        pick = F.when(F.col("qualifier") == q, F.struct(*order, F.col(value_col).alias("_v")))
        cols.append(F.max(pick)["_v"].alias(q))
    raw = fam.groupBy("row_key").agg(*cols)
    typed = raw.select("row_key", *[from_bytes(F.col(q), t).alias(q) for q, t in schema.items()],
                       *[bytes_error(F.col(q), t).alias(f"_bad_{q}") for q, t in schema.items()])
    bad_cells = None
    for q in schema:
        part = typed.where(F.col(f"_bad_{q}")).select("row_key", F.lit(q).alias("qualifier"),
                                                      error_struct(31, f"cell {q} has the wrong length for its type",
                                                                   stage).alias(ERROR_COL))
        bad_cells = part if bad_cells is None else bad_cells.unionByName(part)
    return typed.select("row_key", *schema.keys()), bad_cells
