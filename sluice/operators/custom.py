"""User code: per-record functions, whole-dataset functions and data counters.

``flat_map_rows`` runs a Python function on each record inside Arrow-batched
``mapInArrow`` tasks; the function may emit any number of rows or raise to
reject the record, which is then routed with its input columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from sluice.errors import ERROR_COL, PARSE_ERROR


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str,
                  stage: str = "flat_map") -> tuple[DataFrame, DataFrame]:
    """Apply ``fn(record) -> iterable of output dicts`` to every record.

    Returns ``(rows, rejects)``.  A record for which ``fn`` raises goes to the
    rejects with its input columns and an ``_error`` holding the message.
    """
    out_schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    in_fields = [T.StructField(f"_in_{f.name}", f.dataType, True) for f in df.schema.fields]
    combined = T.StructType([T.StructField("_kind", T.StringType(), False),
                             *[T.StructField(f.name, f.dataType, True) for f in out_schema.fields],
                             *in_fields, T.StructField("_message", T.StringType(), True)])
    out_names = out_schema.fieldNames()
    in_names = df.columns
    arrow_schema = to_arrow_schema(combined)
    empty = dict.fromkeys(combined.fieldNames())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.to_pylist():
                try:
                    made = [{**empty, "_kind": "row", **{k: out.get(k) for k in out_names}} for out in fn(record)]
                except Exception as exc:
                    rows.append({**empty, "_kind": "error", **{f"_in_{k}": record[k] for k in in_names},
                                 "_message": f"{type(exc).__name__}: {exc}"})
                else:
                    rows += made
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    mixed = df.mapInArrow(run, combined)
    ok = mixed.where(F.col("_kind") == "row").select(*out_names)
    err = F.struct(F.lit(PARSE_ERROR).alias("code"), F.col("_message").alias("message"), F.lit(stage).alias("stage"))
    rejects = mixed.where(F.col("_kind") == "error").select(*[F.col(f"_in_{k}").alias(k) for k in in_names],
                                                           err.alias(ERROR_COL))
    return ok, rejects


def transform_dataset(df: DataFrame, fn: Callable[[DataFrame], DataFrame],
                      schema: T.StructType | None = None) -> DataFrame:
    """Apply a user function to a whole dataset (or one micro-batch).

    With ``schema`` the result is checked and rebuilt under it by name.
    """
    out = df.transform(fn)
    if schema is not None:
        out = out.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
    return out


def word_count(df: DataFrame, column: str) -> DataFrame:
    """Occurrences of each word: maximal runs of non-white-space characters."""
    words = df.select(F.explode(F.split(F.col(f"`{column}`"), r"\s+")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def observe_counts(df: DataFrame, name: str, counters: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """Attach named counters that are filled by the next action on the result.

    Counts come from the same pass that produces the data; Spark merges them
    only from successful task attempts, so a retried task is not counted twice.
    """
    obs = Observation(name)
    return df.observe(obs, *[c.alias(k) for k, c in counters.items()]), obs
