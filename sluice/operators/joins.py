"""Multi-input equality joins and lookups.

``join_keyed`` joins N named inputs on one shared composite key.  Inputs
listed as required are inner-joined; the others are attached with left outer
joins; with no required input the result keeps keys found in any input
(a chain of full outer joins on a running coalesce of the key, so a key that
appears only in later inputs is not split).  Join strategy (broadcast,
sort-merge, skew splitting) is left to the planner and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Selection = tuple[str, str, str]  # (input name, column, output alias)

# Pseudo input name that selects the join key itself: ``(KEY, i, alias)`` is
# the i-th key field, coalesced across inputs for outer joins.
KEY = "*key*"


def _prefixed(name: str, df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(f"{name}__{c}") for c in df.columns])


def _eq(left: Column, right: Column, null_safe: bool) -> Column:
    return left.eqNullSafe(right) if null_safe else left == right


def join_keyed(inputs: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]], select: Sequence[Selection],
               required: Sequence[str] | None = None, null_safe: bool = False) -> DataFrame:
    """Join named inputs on per-input key lists and project aliased fields.

    ``required=None`` means every input is required (inner join).  With
    ``null_safe`` NULL keys match each other; otherwise a NULL key matches
    nothing, as in SQL.
    """
    names = list(inputs)
    if len(names) < 2:
        raise ValueError("a join needs at least two inputs")
    width = {len(keys[n]) for n in names}
    if len(width) != 1:
        raise ValueError("every input needs the same number of key fields")
    aliases = [a for _, _, a in select]
    inputs = dict(inputs)
    if len(set(aliases)) != len(aliases):
        raise ValueError("output field names must be unique")
    for n in names:
        for k in keys[n]:
            if k not in inputs[n].columns:
                raise ValueError(f"key {k!r} missing from input {n!r}")
    req = names if required is None else [n for n in names if n in set(required)]
    opt = [n for n in names if n not in req]
    frames = {n: _prefixed(n, inputs[n]) for n in names}
    nkeys = len(keys[names[0]])

    def key_cols(n):
        return [F.col(f"{n}__{k}") for k in keys[n]]

    if req:
        result = frames[req[0]]
        base = key_cols(req[0])
        for n in req[1:] + opt:
            cond = None
            for a, b in zip(base, key_cols(n)):
                c = _eq(a, b, null_safe)
                cond = c if cond is None else cond & c
            result = result.join(frames[n], cond, "inner" if n in req else "left")
        base_cols = key_cols(req[0])
        return result.select(*[(base_cols[int(c)] if n == KEY else F.col(f"{n}__{c}")).alias(a)
                               for n, c, a in select])
    else:
        result = frames[names[0]]
        running = [f"_key{i}" for i in range(nkeys)]
        result = result.select("*", *[c.alias(r) for c, r in zip(key_cols(names[0]), running)])
        for n in names[1:]:
            cond = None
            for r, b in zip(running, key_cols(n)):
                c = _eq(F.col(r), b, null_safe)
                cond = c if cond is None else cond & c
            joined = result.join(frames[n], cond, "full")
            keep = [c for c in joined.columns if c not in running]
            result = joined.select(*keep, *[F.coalesce(F.col(r), b).alias(r) for r, b in zip(running, key_cols(n))])
        running_cols = [F.col(r) for r in running]
        return result.select(*[(running_cols[int(c)] if n == KEY else F.col(f"{n}__{c}")).alias(a)
                               for n, c, a in select])


def join_inner(inputs, keys, select, null_safe: bool = False) -> DataFrame:
    """Keys present in every input; per-key cross product."""
    return join_keyed(inputs, keys, select, required=None, null_safe=null_safe)


def join_required(inputs, keys, select, required: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Keys present in all required inputs; optional inputs null-filled."""
    if not required:
        raise ValueError("name at least one required input, or use join_full_outer")
    return join_keyed(inputs, keys, select, required=required, null_safe=null_safe)


def join_full_outer(inputs, keys, select, null_safe: bool = False) -> DataFrame:
    """Keys present in any input.  Select ``(KEY, i, alias)`` for the i-th coalesced key field."""
    return join_keyed(inputs, keys, select, required=[], null_safe=null_safe)


def map_values(df: DataFrame, column: str, lookup: DataFrame, target: str, default: str,
               code_col: str = "code", label_col: str = "label") -> DataFrame:
    """Replace ``column`` in place by its label, renamed to ``target``.

    NULL or empty input, a missing code, or a NULL or empty label all give
    ``default``.  The lookup is reduced to one label per code first, so a
    duplicated code can never multiply input rows.
    """
    table = (lookup.select(F.col(code_col).alias("_code"), F.col(label_col).alias("_label"))
             .groupBy("_code").agg(F.max("_label").alias("_label")))
    joined = df.join(table, F.col(column) == F.col("_code"), "left")
    src, lab = F.col(column), F.col("_label")
    value = (F.when(src.isNull() | (src == ""), F.lit(default))
             .when(lab.isNull() | (lab == ""), F.lit(default))
             .otherwise(lab))
    cols = [value.alias(target) if c == column else F.col(f"`{c}`") for c in df.columns]
    return joined.select(*cols)


def lookup_value(df: DataFrame, key: Column, lookup: DataFrame, alias: str, code_col: str = "code",
                 label_col: str = "label") -> DataFrame:
    """Point lookup: add ``alias`` = label of ``key`` (NULL on a miss)."""
    table = (lookup.select(F.col(code_col).alias(f"_{alias}_code"), F.col(label_col).alias(f"_{alias}_label"))
             .groupBy(f"_{alias}_code").agg(F.max(f"_{alias}_label").alias(f"_{alias}_label")))
    joined = df.join(table, key == F.col(f"_{alias}_code"), "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], F.col(f"_{alias}_label").alias(alias))


def lookup_map(df: DataFrame, keys: Sequence[Column], lookup: DataFrame, alias: str, code_col: str = "code",
               label_col: str = "label") -> DataFrame:
    """Multi-key lookup: add ``alias`` = map of each found key to its label.

    One left join per key position against the (small) lookup, so no shuffle
    of the input by row; missed and NULL keys are left out of the map.
    """
    out = df
    entries = []
    for i, k in enumerate(keys):
        code, label = f"_{alias}{i}_code", f"_{alias}{i}_label"
        table = (lookup.select(F.col(code_col).alias(code), F.col(label_col).alias(label))
                 .groupBy(code).agg(F.max(label).alias(label)))
        out = out.join(table, k == F.col(code), "left")
        entries.append(F.when(F.col(code).isNotNull(), F.struct(F.col(code).alias("key"), F.col(label).alias("value"))))
    found = F.filter(F.array(*entries), lambda e: e.isNotNull())
    as_map = F.map_from_entries(F.array_distinct(found))
    return out.select(*[F.col(f"`{c}`") for c in df.columns], as_map.alias(alias))
