"""JSON columns: parse once into a VARIANT, then read typed fields from it.

A field is read only when its JSON type fits the declared type: a quoted
number never becomes a long, a number never becomes a string.  A missing key,
a JSON null or a value of another JSON type gives NULL.  Everything runs as
Spark expressions; no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.errors import ERROR_COL, PARSE_ERROR, error_struct

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(text: Column) -> Column:
    """VARIANT of a JSON text (or UTF-8 bytes); NULL when it is not JSON."""
    return F.try_parse_json(text)


def payload_text(payload: Column) -> Column:
    """UTF-8 text of a binary payload; NULL where the bytes are malformed."""
    return F.try_validate_utf8(payload.cast("string"))


def is_object(text: Column, variant: Column) -> Column:
    """True when ``text`` parsed and is a JSON object."""
    return F.coalesce(variant.isNotNull() & F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def json_kind(variant: Column, path: str) -> Column:
    """Type name of the value at ``path`` (``BIGINT``, ``STRING``, ``OBJECT<...>``...), NULL if missing."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def _kind_fits(kind: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return kind.isin(*_INTEGER_KINDS)
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    if isinstance(dtype, T.StringType):
        return kind == "STRING"
    if isinstance(dtype, T.BooleanType):
        return kind == "BOOLEAN"
    if isinstance(dtype, T.ArrayType):
        return kind.startswith("ARRAY")
    if isinstance(dtype, (T.StructType, T.MapType)):
        return kind.startswith("OBJECT")
    return F.lit(True)


def is_object_at(variant: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON object (cast to a map succeeds)."""
    return F.try_variant_get(variant, path, "map<string,variant>").isNotNull()


def array_at(variant: Column, path: str) -> Column:
    """The elements at ``path`` as variants when it is a JSON array, else NULL."""
    return F.try_variant_get(variant, path, "array<variant>")


def field(variant: Column, path: str, dtype: T.DataType | str) -> Column:
    """Strictly typed value at a JSON path (``$.a.b``, ``$.lines[0].sku``).

    Objects and arrays are recognised by a cast that only they survive, so no
    type description of a whole nested value is built; a scalar's JSON type
    is read from its own short type name.
    """
    if isinstance(dtype, str):
        dtype = T._parse_datatype_string(dtype)
    if isinstance(dtype, T.StructType):
        inner = F.struct(*[field(variant, f"{path}.{f.name}", f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(is_object_at(variant, path), inner)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
        return F.transform(array_at(variant, path), lambda x: F.when(F.schema_of_variant(x) == "STRING",
                                                                     F.try_variant_get(x, "$", "string")))
    if isinstance(dtype, T.ArrayType):
        return F.when(array_at(variant, path).isNotNull(), F.try_variant_get(variant, path, dtype.simpleString()))
    if isinstance(dtype, T.MapType):
        return F.when(is_object_at(variant, path), F.try_variant_get(variant, path, dtype.simpleString()))
    value = F.try_variant_get(variant, path, dtype.simpleString())
    return F.when(_kind_fits(json_kind(variant, path), dtype), value)


def parse_json(df: DataFrame, column: Column, schema: T.StructType, stage: str = "parse_json",
               keep: list[str] | None = None) -> DataFrame:
    """Map each JSON object onto ``schema`` by field name (extra keys ignored).

    Returns the schema's fields (plus ``keep`` input columns) and an
    ``_error`` for texts that are not JSON objects (NULL text included).
    """
    staged = df.select(*(keep or []), column.alias("_text")).withColumn("_v", parse(F.col("_text")))
    ok = is_object(F.col("_text"), F.col("_v"))
    values = [field(F.col("_v"), f"$.{f.name}", f.dataType).alias(f.name) for f in schema.fields]
    err = F.when(~ok, error_struct(PARSE_ERROR, F.when(F.col("_text").isNull(), F.lit("null payload"))
                                   .otherwise(F.lit("payload is not a JSON object")), stage))
    return staged.select(*(keep or []), *values, err.alias(ERROR_COL))


def extract_paths(df: DataFrame, column: Column, mapping: Mapping[str, tuple[str, str, bool]],
                  stage: str = "extract_json", keep: list[str] | None = None) -> DataFrame:
    """One column per JSON path: ``{name: (path, type, required)}``.

    A row whose text is not JSON, or that lacks a required path, gets an
    ``_error`` naming the path; optional paths give NULL when missing.
    """
    keep = list(keep or [])
    staged = df.select(*keep, column.alias("_text")).withColumn("_v", parse(F.col("_text")))
    values, checks = [], []
    for name, (path, dtype, required) in mapping.items():
        v = field(F.col("_v"), path, dtype)
        values.append(v.alias(name))
        if required:
            checks.append((v.isNull(), f"required path {path} is missing"))
    err = F.when(F.col("_v").isNull(), error_struct(PARSE_ERROR, "payload is not JSON", stage))
    for cond, msg in checks:
        err = err.when(cond, error_struct(PARSE_ERROR, msg, stage))
    return staged.select(*keep, *values, err.alias(ERROR_COL))


def to_json_record(columns: list[str]) -> Column:
    """Compact JSON object of the named columns, NULLs written as JSON null."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), {"ignoreNullFields": "false"})
