"""Event-log entries: ``(headers map, body)`` rows, and decoding bodies back
into fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.delimited import header_map

# Body formats: name -> delimiter (JSON is handled separately).
BODY_DELIMITERS = {"CSV": ",", "TSV": "\t", "PSV": "|"}


def _resolve(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Match field names case-insensitively, keeping input column order."""
    lower = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() in lower]


def format_event(df: DataFrame, header_fields: Sequence[str], body_fields: Sequence[str] | None = None,
                 fmt: str = "CSV") -> DataFrame:
    """Rows as event entries: headers = non-NULL header fields as text;
    body = body fields (default: all) in input order as CSV, TSV, PSV or JSON."""
    body_cols = _resolve(df, body_fields) if body_fields else list(df.columns)
    headers = header_map(_resolve(df, header_fields))
    if fmt.upper() == "JSON":
        body = F.to_json(F.struct(*[F.col(f"`{c}`") for c in body_cols]), {"ignoreNullFields": "false"})
        return df.select(headers.alias("headers"), body.alias("body"))
    delim = BODY_DELIMITERS[fmt.upper()]
    body = F.concat_ws(delim, *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in body_cols])
    return df.select(headers.alias("headers"), body.alias("body"))
