"""Group-by aggregation, distinct, deduplication and long-to-wide pivots.

Every ordered pick ("first", "last", "the row with the largest price") is a
``min``/``max`` over a struct whose leading fields are the ordering columns.
Those are ordinary declarative aggregates, so Spark combines them map-side
before the shuffle: a hot key that holds a third of the table is reduced to
one partial row per task instead of being collected into one task, as a
``row_number()`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")

# The aggregate functions a group-by accepts, by name.
AGGREGATE_FUNCTIONS = ("count", "count_all", "sum", "avg", "min", "max", "first", "last", "variance", "stddev")


def _check_numeric(df: DataFrame, field: str, fn: str) -> None:
    dtype = dict(df.dtypes)[field]
    if not (dtype in _NUMERIC or dtype.startswith("decimal")):
        raise ValueError(f"{fn}({field}) needs a numeric field, got {dtype}")


def _row_struct(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in exclude])


def aggregate_column(df: DataFrame, fn: str, field: str | None, order_by: Sequence[str] | None = None) -> Column:
    """The Column for one named aggregate of ``field``.

    ``sum`` of an all-NULL group is 0; ``variance`` and ``stddev`` are sample
    statistics (NULL below two values); ``first``/``last`` take the value of
    the first/last row by ``order_by``, NULLs included as values.
    """
    if fn == "count_all":
        return F.count(F.lit(1))
    if field is None:
        raise ValueError(f"{fn} needs a field")
    c = F.col(f"`{field}`")
    if fn == "count":
        return F.count(c)
    if fn in ("sum", "avg", "min", "max", "variance", "stddev"):
        _check_numeric(df, field, fn)
    if fn == "sum":
        return F.coalesce(F.sum(c), F.lit(0))
    if fn == "avg":
        return F.avg(c)
    if fn == "min":
        return F.min(c)
    if fn == "max":
        return F.max(c)
    if fn == "variance":
        return F.var_samp(c)
    if fn == "stddev":
        return F.stddev_samp(c)
    if fn in ("first", "last"):
        if not order_by:
            raise ValueError(f"{fn} needs order_by: row order is not defined otherwise")
        key = F.struct(*[F.col(f"`{o}`") for o in order_by], c.alias("_v"))
        return (F.min(key) if fn == "first" else F.max(key))["_v"]
    raise ValueError(f"unknown aggregate {fn!r}; use one of {AGGREGATE_FUNCTIONS}")


def group_by(df: DataFrame, keys: Sequence[str], aggregates: Sequence[tuple[str, str, str | None]],
             order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: keys, then ``(name, function, field)`` aggregates in order.

    Names must be unique and may not equal a key or their own input field.
    """
    if not keys or not aggregates:
        raise ValueError("group_by needs at least one key and one aggregate")
    names = [n for n, _, _ in aggregates]
    if len(set(names)) != len(names) or set(names) & set(keys):
        raise ValueError("aggregate names must be unique and differ from the keys")
    for name, _, field in aggregates:
        if field is not None and name == field:
            raise ValueError(f"aggregate name {name!r} equals its input field")
    cols = [aggregate_column(df, fn, field, order_by).alias(name) for name, fn, field in aggregates]
    return df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*cols)


def distinct(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows, or distinct values of ``fields`` (other fields dropped)."""
    return (df.select(*[F.col(f"`{f}`") for f in fields]) if fields else df).distinct()


def dedup_any(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One arbitrary whole row per key (per distinct row without keys)."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def dedup_extreme(df: DataFrame, keys: Sequence[str], field: str, op: str = "max",
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """The whole row with the largest (``max``) or smallest (``min``) ``field`` per key.

    Rows whose field is NULL are ignored, so a key whose field is all NULL
    disappears.  NaN ranks above every number.  Ties go to the greatest
    ``tiebreak`` values (NULLs lowest), then to the greatest remaining row.
    """
    _check_numeric(df, field, op)
    f = F.col(f"`{field}`")
    ties = [F.col(f"`{t}`") for t in tiebreak]
    if op == "max":
        rank = [f.alias("_r0")]
    elif op == "min":
        rank = [(~F.isnan(f.cast("double"))).alias("_r0"), (-f).alias("_r1")]
    else:
        raise ValueError("op must be 'max' or 'min'")
    key = F.struct(*rank, *[t.alias(f"_t{i}") for i, t in enumerate(ties)], _row_struct(df).alias("_row"))
    best = df.where(f.isNotNull()).groupBy(*[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(keys)]) \
        .agg(F.max(key).alias("_best"))
    return best.select(*[F.col(f"_best._row.`{c}`").alias(c) for c in df.columns])


def dedup_first_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], pick: str = "first") -> DataFrame:
    """The first or last whole row per key by ``order_by`` (NULLs sort first)."""
    if pick not in ("first", "last"):
        raise ValueError("pick must be 'first' or 'last'")
    return dedup_first_and_last(df, keys, order_by, "_pick", [pick]).drop("_pick")


def dedup_first_and_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], pick_col: str,
                         picks: Sequence[str] = ("first", "last")) -> DataFrame:
    """The first and the last whole row per key in one aggregation, told apart by ``pick_col``."""
    key = F.struct(*[F.col(f"`{o}`").alias(f"_o{i}") for i, o in enumerate(order_by)], _row_struct(df).alias("_row"))
    ends = {"first": F.min(key), "last": F.max(key)}
    found = df.groupBy(*[F.col(f"`{k}`").alias(f"_k{i}") for i, k in enumerate(keys)]).agg(*[ends[p].alias(p) for p in picks])
    each = found.select(F.inline(F.array(*[F.struct(F.lit(p).alias("_pick"), F.col(f"{p}._row").alias("_row")) for p in picks])))
    return each.select(*[F.col(f"_row.`{c}`").alias(c) for c in df.columns], F.col("_pick").alias(pick_col))


def pivot_attributes(df: DataFrame, key: str, name_col: str, value_col: str, names: Sequence[str],
                     order_by: Sequence[str], aliases: dict[str, str] | None = None) -> DataFrame:
    """Long to wide: one row per non-NULL key, one column per listed name.

    For each listed name the value of the last row by ``order_by`` wins, even
    when that value is NULL.  Unlisted names are ignored; a key with no listed
    name still gives a row of NULLs.  One shuffle, no scan for pivot values.
    """
    aliases = aliases or {}
    order = [F.col(f"`{o}`") for o in order_by]
    cols = []
    for n in names:
        pick = F.when(F.col(name_col) == F.lit(n), F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                                                            F.col(value_col).alias("_v")))
        cols.append(F.max(pick)["_v"].alias(aliases.get(n, n)))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*cols)
