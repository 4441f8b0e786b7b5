"""Event logs: append-only ``(ts, headers, body)`` tables read by time slice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_event_range(events: DataFrame, ts_col: str, run_time_ms: int, duration_ms: int,
                     delay_ms: int = 0) -> DataFrame:
    """Rows with ``run - delay - duration <= ts < run - delay`` (epoch ms).

    A plain range predicate on the time column, so it is pushed into the
    Parquet scan and row groups outside the slice are skipped.
    """
    end = int(run_time_ms) - int(delay_ms)
    start = end - int(duration_ms)
    return events.where((F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end)))
