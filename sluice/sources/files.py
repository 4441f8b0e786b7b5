"""File sources: time-partition windows, latest snapshots, text lines with
byte offsets, hour-stamped file selection and incremental listings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from sluice import fs
from sluice.session import scratch_path
from sluice.sinks.files import FORMATS, PARTITION_COL, SNAPSHOT_COL, published_snapshots


def _reader(spark: SparkSession, fmt: str):
    return spark.read.format(FORMATS.get(fmt, fmt))


def retention_cutoff(spark: SparkSession, base: str) -> int | None:
    path = f"{base}/_retention"
    if not fs.exists(spark, path):
        return None
    row = spark.read.json(path).agg(F.max("cutoff_ms")).first()
    return None if row is None else row[0]


def read_partitions(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """All live partitions of a time-partitioned table, with ``partition_time``."""
    df = _reader(spark, fmt).load(base)
    cutoff = retention_cutoff(spark, base)
    if cutoff is not None:
        df = df.where(F.col(PARTITION_COL) >= F.lit(cutoff))
    return df.withColumn("partition_time", F.timestamp_millis(F.col(PARTITION_COL))).drop(PARTITION_COL)


def read_time_partitions(spark: SparkSession, base: str, run_time_ms: int, duration_ms: int, delay_ms: int = 0,
                         fmt: str = "parquet") -> DataFrame:
    """Rows of partitions in ``[run - delay - duration, run - delay)``.

    The bounds are on the partition column, so only partitions in range are
    listed and read (``PartitionFilters`` in the plan).
    """
    end = int(run_time_ms) - int(delay_ms)
    start = end - int(duration_ms)
    df = _reader(spark, fmt).load(base)
    df = df.where((F.col(PARTITION_COL) >= F.lit(start)) & (F.col(PARTITION_COL) < F.lit(end)))
    cutoff = retention_cutoff(spark, base)
    if cutoff is not None:
        df = df.where(F.col(PARTITION_COL) >= F.lit(cutoff))
    return df


def read_latest_snapshot(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    """The newest published snapshot, with ``snapshot_time``; fails when none exists."""
    times = published_snapshots(spark, base)
    if not times:
        raise FileNotFoundError(f"no published snapshot under {base}")
    latest = times[-1]
    df = _reader(spark, fmt).load(f"{base}/{SNAPSHOT_COL}={latest}")
    return df.withColumn("snapshot_time", F.timestamp_millis(F.lit(latest)))


# What ``text_lines`` reads of every line: its file, the byte range of the file that a task read it from, and its length.
_PLACE = {"path": "file_path", "block": "file_block_start", "file_size": "file_size"}

# Files that Spark unpacks while reading; their size says nothing about the bytes of their lines.
COMPRESSED = r"(?i)\.(gz|bz2|deflate|lz4|snappy|zst)\z"


def text_lines(reader: DataFrameReader | DataStreamReader, root: str, recursive: bool = True) -> DataFrame:
    """Lines of all text files under ``root`` as ``number_lines`` takes them, from a batch or a stream reader.

    Only a line feed ends a line.  Large files are read in byte ranges, by several tasks.
    """
    files = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower()).load(root)
    return files.select("value", F.octet_length("value").cast("long").alias("bytes"),
                        *[F.col(f"_metadata.{field}").alias(name) for name, field in _PLACE.items()])


def _bytes_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the bytes, line feeds included, of all lines that the same task read before a line."""
    total = 0
    for batch in batches:
        ends = total + np.cumsum(batch["bytes"].to_numpy() + 1)
        yield batch.append_column("before", pa.array(np.concatenate([[total], ends])[:-1].astype(np.int64)))
        total = int(ends[-1]) if len(ends) else total


def number_lines(lines: DataFrame) -> DataFrame:
    """``path``, ``offset`` (byte offset of the line start) and ``body`` of lines from ``text_lines``.

    A task only knows how far a line is from the start of its own byte range.
    The lines are therefore written once, to a folder of this run; the sizes of
    all ranges, one row each, then tell where in its file every range starts.
    ``body`` has neither the line feed nor a carriage return before it.  A byte
    order mark is no part of the first line, but counts for the offsets of the
    others.
    """
    spark = lines.sparkSession
    staged, starts = scratch_path(spark, "lines"), scratch_path(spark, "line_ranges")
    schema = T.StructType([*lines.schema.fields, T.StructField("before", T.LongType())])
    lines.mapInArrow(_bytes_before, schema).write.parquet(staged)
    read = spark.read.schema(schema).parquet(staged)

    ranges = read.groupBy("path", "file_size", "block").agg(F.min("before").alias("first"), F.max(F.col("before") + F.col("bytes") + 1).alias("end"))
    size = F.col("end") - F.col("first")
    file = Window.partitionBy("path")
    unread = F.col("file_size") - F.sum(size).over(file)  # the mark's three bytes, less one if no line feed ends the file
    mark = F.when(unread.isin(2, 3) & ~F.col("path").rlike(COMPRESSED), 3).otherwise(0)
    earlier = F.coalesce(F.sum(size).over(file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges.select("path", "block", (earlier - F.col("first")).alias("shift"), mark.alias("mark")).write.parquet(starts)

    offset = F.col("before") + F.col("shift")
    return (read.join(spark.read.parquet(starts), ["path", "block"])
            .select("path", F.when(offset > 0, offset + F.col("mark")).otherwise(offset).alias("offset"), F.regexp_replace("value", r"\r\z", "").alias("body")))


def read_text(spark: SparkSession, root: str, path_regex: str = ".*", recursive: bool = True,
              ignore_missing: bool = False, with_path: bool = True) -> DataFrame:
    """One row per line: ``offset`` (byte offset of the line start), ``body``
    (without its terminator) and the file ``path``.

    ``path_regex`` must match the whole path and is applied to the file
    listing before any content is read.  One file may be read by many tasks;
    the files are read when this is called (see ``number_lines``).  With
    ``ignore_missing`` a missing root gives an empty result.
    """
    cols = ["offset", "body"] + (["path"] if with_path else [])
    if ignore_missing and not fs.exists(spark, root):
        return spark.createDataFrame([], "offset bigint, body string, path string").select(*cols)
    lines = text_lines(spark.read, root, recursive).where(F.col("path").rlike(rf"\A(?:{path_regex})\z"))
    return number_lines(lines).select(*cols)


HOUR_IN_PATH = r"([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2})"


def hour_of_path(path: Column) -> Column:
    """Epoch ms of the first ``yyyy-MM-dd-HH`` written in a path, NULL without one."""
    from sluice.functions.datetime import epoch_millis

    text = F.regexp_extract(path, HOUR_IN_PATH, 1)
    parts = F.split(text, "-")
    return F.when(text != "", epoch_millis(parts[0], parts[1], parts[2], parts[3], F.lit(0), F.lit(0)))


def select_hour_range(files: DataFrame, path_col: str, start_ms: int, end_ms: int) -> DataFrame:
    """Rows whose path names an hour in ``[start, end)``, with ``file_hour``."""
    h = hour_of_path(F.col(path_col))
    return (files.withColumn("_hour", h).where((F.col("_hour") >= start_ms) & (F.col("_hour") < end_ms))
            .withColumn("file_hour", F.timestamp_millis(F.col("_hour"))).drop("_hour"))


def new_files(listing: DataFrame, path_col: str, ledger: DataFrame, run_time_ms: int, expiry_ms: int,
              ledger_path_col: str = "file_path", ledger_time_col: str = "processed_ts") -> DataFrame:
    """Files without an unexpired ledger entry (processed after ``run - expiry``).

    A left-anti join: the ledger is reduced to distinct live paths first, so
    repeated entries act as one and the join never multiplies rows.
    """
    cutoff = F.timestamp_millis(F.lit(int(run_time_ms) - int(expiry_ms)))
    live = ledger.where(F.col(ledger_time_col) > cutoff).select(F.col(ledger_path_col).alias("_p")).distinct()
    return listing.join(live, F.col(path_col) == F.col("_p"), "left_anti")
