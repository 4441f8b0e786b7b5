"""Feature preparation: numeric feature selection, sparse feature records
and tokenisation."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = ("tinyint", "smallint", "int", "bigint", "float", "double")


def feature_columns(df: DataFrame, label: str, include: Sequence[str] | None = None,
                    exclude: Sequence[str] | None = None) -> list[str]:
    """Numeric columns to use as features, never the label: those listed, or all others in schema order."""
    if include and exclude:
        raise ValueError("give the features to include or those to exclude, not both")
    types = dict(df.dtypes)
    numeric = [c for c in df.columns if types[c] in _NUMERIC or types[c].startswith("decimal")]
    if include:
        missing = [c for c in include if c not in numeric]
        if missing:
            raise ValueError(f"not numeric or unknown feature fields: {missing}")
        chosen = list(include)
    else:
        chosen = [c for c in numeric if c not in set(exclude or [])]
    return [c for c in chosen if c != label]


def sparse_features(df: DataFrame, features: Sequence[str], label: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's features as a sparse vector record ``(size, indices, values)``.

    Indices (0-based, ascending) name the features that are non-NULL and
    non-zero; values are those features as doubles.  The label is a double
    (booleans as 1.0/0.0) and never a feature.
    """
    if label in features:
        raise ValueError("the label cannot be a feature")
    vals = F.array(*[F.col(f"`{f}`").cast("double") for f in features])
    n = len(features)
    idx = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: vals[i].isNotNull() & (vals[i] != 0))
    return df.select(*keep, F.col(f"`{label}`").cast("double").alias("label"), F.lit(n).alias("size"),
                     idx.alias("indices"), F.transform(idx, lambda i: vals[i]).alias("values"))


def category_counts(df: DataFrame, features: Sequence[str], categories: Mapping[str, int]) -> DataFrame:
    """Each feature with its declared number of categories and the values that break the declaration.

    A feature of ``n`` categories holds whole numbers from 0 to ``n - 1``.
    Everything is counted in one pass.  Columns: ``feature``, ``position``,
    ``n_categories``, ``n_values``, ``n_outside``; the second and last of the
    counts are null for a continuous feature.
    """
    if wrong := [f for f, n in categories.items() if f not in features or isinstance(n, bool) or not isinstance(n, int) or n < 1]:
        raise ValueError(f"not features with a whole number of categories: {wrong}")
    counts = []
    for feature in features:
        value = F.col(f"`{feature}`").cast("double")
        n = categories.get(feature)
        valid = (value >= 0) & (value < n) & (value == F.floor(value)) if n else F.lit(True)
        counts += [F.count(value).alias(f"n{len(counts)}"), F.count_if(value.isNotNull() & ~valid).alias(f"n{len(counts) + 1}")]
    row = df.agg(*counts)
    listed = [F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), F.lit(categories.get(f)).cast("int").alias("n_categories"),
                       F.col(f"n{2 * i}").alias("n_values"), (F.col(f"n{2 * i + 1}") if f in categories else F.lit(None).cast("long")).alias("n_outside"))
              for i, f in enumerate(features)]
    return row.select(F.inline(F.array(*listed)))


def tokenize(c: Column, splitter: str, is_array: bool = False) -> Column:
    """Tokens of a string split at every ``splitter`` (a literal), empty
    tokens kept; a string array passes through; NULL gives an empty array."""
    if is_array:
        return F.coalesce(c, F.array().cast("array<string>"))
    return F.coalesce(F.split(c, re.escape(splitter), -1), F.array().cast("array<string>"))
