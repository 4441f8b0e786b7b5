"""Projections, type conversion, byte encodings and row reshaping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.errors import ERROR_COL, error_struct, split


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


# ------------------------------------------------------------------ project
def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] | None = None,
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Keep or drop fields (never both) and rename some, in one ``select``.

    Input column order is kept.  Renames are simultaneous, so names may be
    swapped; the resulting names must be unique and at least one field must
    remain.
    """
    if keep and drop:
        raise ValueError("give keep or drop, not both")
    rename = dict(rename or {})
    for name in list(keep or []) + list(drop or []) + list(rename):
        if name not in df.columns:
            raise ValueError(f"unknown field {name!r}")
    cols = [c for c in df.columns if (not keep or c in keep) and (not drop or c not in drop)]
    if not cols:
        raise ValueError("the projection drops every field")
    out = [rename.get(c, c) for c in cols]
    if len(set(out)) != len(out):
        raise ValueError(f"renaming gives duplicate field names: {out}")
    return df.select(*[_c(c).alias(o) for c, o in zip(cols, out)])


# ------------------------------------------------------------ convert types
_WIDENING = ["int", "bigint", "float", "double"]
_SIMPLE = {"boolean", "int", "bigint", "float", "double", "string", "binary", "smallint", "tinyint"}
_ALIASES = {"long": "bigint", "integer": "int", "short": "smallint", "byte": "tinyint", "bytes": "binary"}


def _norm(t: str) -> str:
    t = t.lower()
    return _ALIASES.get(t, t)


def check_conversion(source: str, target: str) -> None:
    """Raise unless ``source -> target`` is string to any, any to string, or widening."""
    s, t = _norm(source), _norm(target)
    if s not in _SIMPLE or t not in _SIMPLE:
        raise ValueError(f"only simple types convert, not {s} -> {t}")
    if s == t or s == "string" or t == "string":
        return
    if s in _WIDENING and t in _WIDENING and _WIDENING.index(s) < _WIDENING.index(t):
        return
    raise ValueError(f"narrowing or unsupported conversion {s} -> {t}")


def convert_types(df: DataFrame, conversions: Mapping[str, str]) -> DataFrame:
    """Cast fields, refusing narrowing before any row is read.

    String targets use Spark's cast text (``true``, ``1711.67``); string
    sources use Spark's casts, so a bad string is an error under ANSI mode
    (``try_convert_types`` routes such rows instead).
    """
    types = dict(df.dtypes)
    for name, target in conversions.items():
        if name not in types:
            raise ValueError(f"unknown field {name!r}")
        check_conversion(types[name], target)
    return df.select(*[_c(c).cast(_norm(conversions[c])).alias(c) if c in conversions else _c(c)
                       for c in df.columns])


def try_convert_types(df: DataFrame, conversions: Mapping[str, str], stage: str = "convert") -> tuple[DataFrame, DataFrame]:
    """As ``convert_types``, but rows whose non-NULL value does not convert are routed."""
    types = dict(df.dtypes)
    for name, target in conversions.items():
        check_conversion(types[name], target)
    converted = {c: (_c(c)).try_cast(_norm(t)) for c, t in conversions.items()}
    bad = None
    for c, v in converted.items():
        cond = _c(c).isNotNull() & v.isNull()
        err = error_struct(31, f"cannot convert {c} to {conversions[c]}", stage)
        bad = F.when(cond, err) if bad is None else bad.when(cond, err)
    out = df.select(*[converted[c].alias(c) if c in converted else _c(c) for c in df.columns], bad.alias(ERROR_COL))
    return split(out)


# ----------------------------------------------------------- convert binary
def to_bytes(c: Column, dtype: str) -> Column:
    """Fixed-width big-endian bytes of a simple value; strings as UTF-8.

    int 4 bytes and bigint 8 bytes (two's complement), float 4 and double 8
    (IEEE 754 bits), boolean one byte 1/0.  NULL stays NULL.
    """
    t = _norm(dtype)
    if t == "string":
        return F.encode(c, "UTF-8")
    if t == "binary":
        return c
    if t == "boolean":
        return F.when(c.isNotNull(), F.unhex(F.when(c, F.lit("01")).otherwise(F.lit("00"))))
    if t in ("int", "smallint", "tinyint"):
        width = {"int": 8, "smallint": 4, "tinyint": 2}[t]
        mask = (1 << (width * 4)) - 1
        return F.unhex(F.lpad(F.hex(c.cast("bigint").bitwiseAND(F.lit(mask))), width, "0"))
    if t == "bigint":
        return F.unhex(F.lpad(F.hex(c.cast("bigint")), 16, "0"))
    if t == "double":
        bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), c.cast("double")).cast("bigint")
        return F.when(c.isNotNull(), F.unhex(F.lpad(F.hex(bits), 16, "0")))
    if t == "float":
        bits = F.reflect(F.lit("java.lang.Float"), F.lit("floatToIntBits"), c.cast("float")).cast("bigint")
        return F.when(c.isNotNull(), F.unhex(F.lpad(F.hex(bits.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")))
    raise ValueError(f"cannot convert {dtype} to bytes")


def utf8_text(b: Column) -> Column:
    """Text of UTF-8 bytes; NULL where they are malformed, for example cut inside a character."""
    return F.try_validate_utf8(b.cast("string"))


BYTE_WIDTH = {"int": 4, "bigint": 8, "double": 8, "float": 4, "boolean": 1, "smallint": 2, "tinyint": 1}


def from_bytes(b: Column, dtype: str) -> Column:
    """Inverse of ``to_bytes``.  A value of the wrong width (or a boolean byte
    other than 0/1) gives NULL; ``bytes_error`` reports such values."""
    t = _norm(dtype)
    if t == "string":
        return utf8_text(b)
    if t == "binary":
        return b
    width = BYTE_WIDTH.get(t)
    if width is None:
        raise ValueError(f"cannot convert bytes to {dtype}")
    ok = F.octet_length(b) == width
    h = F.hex(b)
    if t == "boolean":
        return F.when(ok & (h == "01"), F.lit(True)).when(ok & (h == "00"), F.lit(False))
    if t == "bigint":
        return F.when(ok, F.conv(h, 16, -10).cast("bigint"))
    unsigned = F.conv(h, 16, 10).cast("bigint")
    if t in ("int", "smallint", "tinyint"):
        top = 1 << (width * 8)
        signed = F.when(unsigned >= top // 2, unsigned - F.lit(top)).otherwise(unsigned)
        return F.when(ok, signed.cast(t))
    if t == "double":
        bits = F.conv(h, 16, -10).cast("bigint")
        return F.when(ok, F.reflect(F.lit("java.lang.Double"), F.lit("longBitsToDouble"), bits).cast("double"))
    if t == "float":
        signed = F.when(unsigned >= (1 << 31), unsigned - F.lit(1 << 32)).otherwise(unsigned).cast("int")
        return F.when(ok, F.reflect(F.lit("java.lang.Float"), F.lit("intBitsToFloat"), signed).cast("float"))
    raise ValueError(f"cannot convert bytes to {dtype}")


def bytes_error(b: Column, dtype: str) -> Column:
    """True when a non-NULL byte value cannot decode as ``dtype``."""
    t = _norm(dtype)
    if t == "binary":
        return F.lit(False)
    return b.isNotNull() & from_bytes(b, t).isNull()


def convert_binary(df: DataFrame, conversions: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Replace fields by ``(output name, 'to_bytes')`` or typed values by ``(output name, type)``.

    ``{'LOGIN_COUNT': ('login_bytes', 'to_bytes')}`` encodes with the field's
    own type; ``{'cell': ('visits', 'int')}`` decodes bytes to int.
    """
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        if c not in conversions:
            cols.append(_c(c))
            continue
        out, how = conversions[c]
        cols.append((to_bytes(_c(c), types[c]) if how == "to_bytes" else from_bytes(_c(c), how)).alias(out))
    return df.select(*cols)


# ------------------------------------------------------------ conform schema
def conform_schema(df: DataFrame, target: T.StructType, stage: str = "conform") -> tuple[DataFrame, DataFrame]:
    """Rebuild rows under ``target`` by field name.

    A target field missing from the input, or of a different type, is an
    error before any row is read.  Rows holding NULL in a non-nullable target
    field are routed to the rejects (with the input columns).
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    for f in target.fields:
        if f.name not in types:
            raise ValueError(f"target field {f.name!r} is missing from the input")
        if types[f.name] != f.dataType:
            raise ValueError(f"field {f.name!r} is {types[f.name].simpleString()}, target wants {f.dataType.simpleString()}")
    err = None
    for f in target.fields:
        if not f.nullable:
            cond = _c(f.name).isNull()
            e = error_struct(31, f"non-null field {f.name} is null", stage)
            err = F.when(cond, e) if err is None else err.when(cond, e)
    err = err if err is not None else F.lit(None).cast("struct<code:int,message:string,stage:string>")
    marked = df.withColumn(ERROR_COL, err)
    ok = marked.where(F.col(ERROR_COL).isNull()).select(*[_c(f.name) for f in target.fields])
    rejects = marked.where(F.col(ERROR_COL).isNotNull())
    return ok, rejects


# ------------------------------------------------------------- column case
def normalize_column_case(df: DataFrame, mode: str = "lower") -> DataFrame:
    """Upper- or lower-case every field name; a collision is an error."""
    if mode == "none":
        return df
    if mode not in ("lower", "upper"):
        raise ValueError("mode must be lower, upper or none")
    names = [c.lower() if mode == "lower" else c.upper() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"field names collide after {mode}-casing")
    return df.toDF(*names)


# --------------------------------------------------------------- clone rows
def clone_rows(df: DataFrame, copies: int) -> DataFrame:
    """Emit every row ``copies`` times (``copies >= 1``)."""
    if not isinstance(copies, int) or copies < 1:
        raise ValueError("copies must be a positive whole number")
    if copies == 1:
        return df
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))).drop("_copy")


# ------------------------------------------------------------ unpivot (melt)
def unpivot_attributes(df: DataFrame, ids: Mapping[str, str], fields: Mapping[str, str],
                       attribute: str = "attribute", value: str = "value") -> DataFrame:
    """Wide to long: one ``(ids..., attribute, value)`` row per non-NULL listed field.

    ``ids`` maps input id fields to output names, ``fields`` maps listed
    fields to attribute names.  Values become text (Spark's cast).
    """
    staged = df.select(*[_c(i).alias(o) for i, o in ids.items()],
                       *[_c(f).cast("string").alias(a) for f, a in fields.items()])
    long = staged.unpivot(list(ids.values()), list(fields.values()), attribute, value)
    return long.where(F.col(value).isNotNull())
