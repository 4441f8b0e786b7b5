"""Time-series cubes: roll facts up per dimension group and resolution, and
slice the rolled-up table.

A cube is stored as one long table with columns ``aggregation, resolution,
bucket, <every dimension>, <every measure>``; dimensions outside a group are
NULL, and the aggregation name tells an absent dimension from a NULL value.
COUNTER measures add; GAUGE measures keep the value of the latest fact (by
fact time, ties to the greatest value).  Both are partial-aggregatable, so a
rollup is one shuffle with map-side combining, and cubes can be merged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTER = "COUNTER"
GAUGE = "GAUGE"


def cube_facts(df: DataFrame, time_seconds: Column, dimensions: Sequence[str],
               measures: Mapping[str, Column], order_time: Column | None = None) -> DataFrame:
    """Shape rows into facts: ``_time`` (s), string dimensions, long measures
    (truncated toward zero; NaN gives 0).  ``order_time`` (default the fact
    time) decides which fact is the latest for gauges."""
    dims = [F.col(f"`{d}`").cast("string").alias(d) for d in dimensions]
    meas = []
    for name, c in measures.items():
        d = c.cast("double")
        meas.append(F.when(F.isnan(d), F.lit(0).cast("bigint")).otherwise((c).try_cast("bigint")).alias(name))
    order = time_seconds if order_time is None else order_time
    return df.select(time_seconds.cast("long").alias("_time"), order.cast("long").alias("_order"), *dims, *meas)


def cube_rollup(facts: DataFrame, aggregations: Mapping[str, Sequence[str]], resolutions: Sequence[int],
                measures: Mapping[str, str], keep_gauge_time: bool = False) -> DataFrame:
    """Roll facts (from ``cube_facts``) up per named dimension group and resolution.

    ``aggregations`` maps a group name to its dimensions; ``measures`` maps a
    measure column to COUNTER or GAUGE.  Only the named groups are built.
    With ``keep_gauge_time`` a gauge is kept as ``<m>__latest`` =
    struct(time, value), which ``merge_cubes`` needs to merge exactly.
    """
    all_dims = sorted({d for dims in aggregations.values() for d in dims},
                      key=lambda d: [c for c in facts.columns].index(d))
    cells = []
    for name, dims in aggregations.items():
        for res in resolutions:
            cells.append(F.struct(F.lit(name).alias("aggregation"), F.lit(int(res)).alias("resolution"),
                                  *[(F.col(d) if d in dims else F.lit(None).cast("string")).alias(d)
                                    for d in all_dims]))
    exploded = facts.select(F.explode(F.array(*cells)).alias("_cell"), "_time", "_order", *measures.keys())
    rows = exploded.select(
        F.col("_cell.aggregation").alias("aggregation"), F.col("_cell.resolution").alias("resolution"),
        (F.floor(F.col("_time") / F.col("_cell.resolution")) * F.col("_cell.resolution")).cast("long").alias("bucket"),
        *[F.col(f"_cell.{d}").alias(d) for d in all_dims], "_order", *measures.keys())
    aggs = []
    for m, kind in measures.items():
        if kind == COUNTER:
            aggs.append(F.sum(m).alias(m))
        elif kind == GAUGE:
            latest = F.when(F.col(m).isNotNull(), F.struct(F.col("_order").alias("_t"), F.col(m).alias("_v")))
            if keep_gauge_time:
                aggs.append(F.max(latest).alias(f"{m}__latest"))
            else:
                aggs.append(F.max(latest)["_v"].alias(m))
        else:
            raise ValueError(f"measure {m!r}: kind must be COUNTER or GAUGE")
    return rows.groupBy("aggregation", "resolution", "bucket", *all_dims).agg(*aggs)


def merge_cubes(old: DataFrame, new: DataFrame, measures: Mapping[str, str], key: Sequence[str]) -> DataFrame:
    """Merge two cubes built with ``keep_gauge_time=True`` cell by cell.

    Counters add (NULL only when both sides are NULL); gauges keep the value
    with the later fact time, ties to the greater value, so merging is
    associative and the order of merges does not matter.
    """
    cols = [*key, *[m if kind == COUNTER else f"{m}__latest" for m, kind in measures.items()]]
    both = old.select(*cols).unionByName(new.select(*cols))
    aggs = [F.sum(m).alias(m) if kind == COUNTER else F.max(f"{m}__latest").alias(f"{m}__latest")
            for m, kind in measures.items()]
    return both.groupBy(*key).agg(*aggs)


def finish_gauges(cube: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Replace ``<m>__latest`` structs by their values."""
    out = cube
    for m, kind in measures.items():
        if kind == GAUGE:
            out = out.withColumn(m, F.col(f"{m}__latest._v")).drop(f"{m}__latest")
    return out


def cube_query(cube: DataFrame, aggregation: str, resolution: int, start_ts: int, end_ts: int,
               measures: Mapping[str, str], group_by: Sequence[str] = (),
               dimension_values: Mapping[str, str] | None = None, limit: int | None = None) -> DataFrame:
    """Slice a cube into one series per group and measure.

    Keeps cells of ``aggregation`` at ``resolution`` with ``start_ts <= bucket
    < end_ts`` (epoch s) matching ``dimension_values``, then combines cells per
    ``(group_by..., bucket)`` with each measure's function (MAX, MIN, SUM or
    LATEST = value of the greatest bucket).  ``limit`` keeps the first series
    points in (group, bucket) order, as a top-k report.
    """
    cond = (F.col("aggregation") == aggregation) & (F.col("resolution") == int(resolution)) \
        & (F.col("bucket") >= int(start_ts)) & (F.col("bucket") < int(end_ts))
    for d, v in (dimension_values or {}).items():
        cond = cond & (F.col(d) == F.lit(v))
    fns = {"MAX": F.max, "MIN": F.min, "SUM": F.sum}
    aggs = []
    for m, fn in measures.items():
        f = fn.upper()
        if f in fns:
            aggs.append(fns[f](m).alias(m))
        elif f == "LATEST":
            aggs.append(F.max(F.struct("bucket", F.col(m).alias("_v")))["_v"].alias(m))
        else:
            raise ValueError(f"unknown cube query function {fn!r}")
    out = cube.where(cond).groupBy(*group_by, "bucket").agg(*aggs)
    if limit is not None:
        out = out.orderBy(*group_by, "bucket").limit(int(limit))
    return out
