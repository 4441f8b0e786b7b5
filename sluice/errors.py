"""Error routing.

An operator that can reject rows computes one nullable ``_error`` column of
type ``struct<code int, message string, stage string>``.  ``split`` turns it
into two DataFrames: rows that passed (without the column) and rejects (with
it).  Both sides are filters over one plan; a caller that consumes both should
write the parent once (or checkpoint it) to avoid recomputing the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_COL = "_error"
PARSE_ERROR = 31


def error_struct(code: int | Column, message: str | Column, stage: str | Column) -> Column:
    """Build an ``_error`` value."""
    code_c = code if isinstance(code, Column) else F.lit(code)
    msg_c = message if isinstance(message, Column) else F.lit(message)
    stage_c = stage if isinstance(stage, Column) else F.lit(stage)
    return F.struct(code_c.cast("int").alias("code"), msg_c.cast("string").alias("message"),
                    stage_c.cast("string").alias("stage"))


def error_when(condition: Column, code: int, message: str | Column, stage: str) -> Column:
    """``_error`` value when ``condition`` holds (a NULL condition counts as failing)."""
    return F.when(F.coalesce(condition, F.lit(True)), error_struct(code, message, stage))


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed exactly once per row.

    Routing filters on an error column would otherwise be pushed below the
    projections that compute it, copying a whole parser into the filter (and
    evaluating it again there).  A one-element generator is a boundary that
    filters on its output are never pushed through.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*cols))))


def split(df: DataFrame, error_col: str = ERROR_COL, once: bool = True) -> tuple[DataFrame, DataFrame]:
    """Return ``(ok, rejects)``: rows without an error, and rows with one.

    With ``once`` (for parsers) each row is evaluated exactly once before
    routing; without it (for cheap rules) the routing filters may be pushed
    into the scan, where Parquet statistics can skip row groups.
    """
    once = evaluated_once(df) if once else df
    ok = once.where(F.col(error_col).isNull()).drop(error_col)
    rejects = once.where(F.col(error_col).isNotNull())
    return ok, rejects


def collect_errors(rejects: DataFrame, message_field: str | None = "err_msg", code_field: str | None = "err_code",
                   stage_field: str | None = "err_stage", error_col: str = ERROR_COL) -> DataFrame:
    """Flatten rejects to their input columns plus message, code and stage.

    A field whose name is ``None`` is left out; a name that clashes with an
    input column is an error.
    """
    inputs = [c for c in rejects.columns if c != error_col]
    extra = []
    for name, part in ((code_field, "code"), (stage_field, "stage"), (message_field, "message")):
        if name is None:
            continue
        if name in inputs:
            raise ValueError(f"error field {name!r} clashes with an input column")
        extra.append(F.col(f"{error_col}.{part}").alias(name))
    return rejects.select(*[F.col(c) for c in inputs], *extra)


def apply_error_policy(df: DataFrame, policy: str, error_col: str = ERROR_COL) -> tuple[DataFrame, DataFrame | None]:
    """Handle rejected rows by policy.

    ``skip``: drop them.  ``fail``: the job stops at the first rejected row
    (raised inside the task that meets it).  ``route``: return them as a second
    DataFrame.  Returns ``(ok, rejects_or_None)``.
    """
    if policy == "skip":
        return evaluated_once(df).where(F.col(error_col).isNull()).drop(error_col), None
    if policy == "fail":
        guard = F.when(F.col(error_col).isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("rejected row: "), F.col(f"{error_col}.message"))).cast("boolean"))
        return evaluated_once(df).where(guard).drop(error_col), None
    if policy == "route":
        return split(df, error_col)
    raise ValueError(f"unknown error policy {policy!r}; use skip, fail or route")
