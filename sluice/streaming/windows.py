"""Event-time windows.

The same functions run on batch and streaming DataFrames: ``F.window`` adds
the window as a grouping key, and on a stream a watermark on the event-time
column bounds the state kept for open windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.datetime import millis_to_timestamp


def event_time(df: DataFrame, millis_col: str, alias: str = "event_time") -> DataFrame:
    """Add a ``timestamp`` event-time column from epoch milliseconds."""
    return df.withColumn(alias, millis_to_timestamp(F.col(millis_col)))


def windowed(df: DataFrame, time_col: str, width: str, slide: str | None = None,
             watermark: str | None = None) -> tuple[DataFrame, Column]:
    """Return ``(df, window column)`` for width/slide windows aligned to the epoch.

    ``slide`` must not exceed ``width``; ``watermark`` (e.g. '2 hours') is
    applied on streams so late rows beyond it are dropped and state is freed.
    """
    if watermark:
        df = df.withWatermark(time_col, watermark)
    w = F.window(F.col(time_col), width, slide) if slide else F.window(F.col(time_col), width)
    return df, w


def sliding_window_totals(purchases: DataFrame, width: str = "1 hour", slide: str = "15 minutes",
                          watermark: str | None = None) -> DataFrame:
    """Rows and revenue (price * quantity where both are known) per window and currency."""
    df = event_time(purchases, "ts")
    df, w = windowed(df, "event_time", width, slide, watermark)
    revenue = F.when(F.col("price").isNotNull() & F.col("quantity").isNotNull() & ~F.isnan("price"),
                     F.col("price") * F.col("quantity"))
    out = df.groupBy(w.alias("window"), "currency").agg(F.count(F.lit(1)).alias("n_rows"),
                                                        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
    return out.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "currency", "n_rows", "revenue")


def tumbling_trade_totals(trades: DataFrame, width: str = "5 minutes", watermark: str | None = None) -> DataFrame:
    """Trades, volume and volume-weighted price per window and ticker (decoded trades).

    The price is NULL where the volume is zero.
    """
    df = event_time(trades, "ts")
    df, w = windowed(df, "event_time", width, None, watermark)
    out = df.groupBy(w.alias("window"), "ticker").agg(
        F.count(F.lit(1)).alias("n_trades"), F.sum(F.col("num").cast("bigint")).alias("volume"),
        F.try_divide(F.sum(F.col("num") * F.col("price")), F.sum("num")).alias("vwap"))
    return out.select(F.col("window.start").alias("window_start"), "ticker", "n_trades", "volume", "vwap")


def hourly_counts(df: DataFrame, time_col: str, keys: Sequence[str] = (), watermark: str | None = None) -> DataFrame:
    """Rows per event-time hour (and keys), bounded by a watermark on streams."""
    df, w = windowed(df, time_col, "1 hour", None, watermark)
    out = df.groupBy(w.alias("window"), *keys).agg(F.count(F.lit(1)).alias("n_events"))
    return out.select(F.col("window.start").alias("hour"), *keys, "n_events")
