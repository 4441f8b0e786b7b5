"""Field protection and payload coding: digests, text encodings, AES
encryption and compression, applied per column.

Digests, Base64, hex and AES are Spark built-ins.  Base32 and the
compression codecs have no built-in, so they run as Arrow-batched pandas UDFs
over the standard library (one call per batch, not per row).
"""

from __future__ import annotations

import base64
import binascii
import gzip
import io
import zipfile
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.reshape import from_bytes, to_bytes, utf8_text

HASH_ALGORITHMS = ("MD2", "MD5", "SHA1", "SHA256", "SHA384", "SHA512")


def digest(c: Column, algorithm: str) -> Column:
    """Lower-case hex digest of a string's UTF-8 bytes; NULL stays NULL."""
    a = algorithm.upper().replace("-", "")
    if a == "MD5":
        return F.md5(c)
    if a == "SHA1":
        return F.sha1(c)
    if a in ("SHA256", "SHA384", "SHA512"):
        return F.sha2(c, int(a[3:]))
    if a == "MD2":
        return F.when(c.isNotNull(), F.reflect(F.lit("org.apache.commons.codec.digest.DigestUtils"),
                                               F.lit("md2Hex"), c))
    raise ValueError(f"unknown hash {algorithm!r}; use one of {HASH_ALGORITHMS}")


def hash_columns(df: DataFrame, fields: list[str], algorithm: str) -> DataFrame:
    """Replace string fields in place by their digest; a non-string field is an error."""
    types = dict(df.dtypes)
    for f in fields:
        if types.get(f) != "string":
            raise ValueError(f"can only hash string fields; {f!r} is {types.get(f)}")
    return df.select(*[digest(F.col(f"`{c}`"), algorithm).alias(c) if c in fields else F.col(f"`{c}`")
                       for c in df.columns])


# ----------------------------------------------------------------- encodings
@F.pandas_udf(T.StringType())
def _base32_encode(values: pd.Series) -> pd.Series:
    return values.map(lambda b: None if b is None else base64.b32encode(bytes(b)).decode("ascii"))


@F.pandas_udf(T.BinaryType())
def _base32_decode(values: pd.Series) -> pd.Series:
    def dec(s):
        if s is None:
            return None
        try:
            return base64.b32decode(s)
        except (binascii.Error, ValueError):
            return None
    return values.map(dec)


def _as_bytes(c: Column, dtype: str) -> Column:
    return F.encode(c, "UTF-8") if dtype == "string" else c


def encode(c: Column, method: str, dtype: str = "binary") -> Column:
    """Text encoding of a value's bytes (strings as UTF-8): BASE64, BASE32, HEX or NONE.

    Base64 is standard with padding and no line breaks; hex is lower case.
    """
    b = _as_bytes(c, dtype)
    m = method.upper().replace("STRING_", "")
    if m == "BASE64":
        return F.regexp_replace(F.base64(b), "[\\r\\n]", "")
    if m == "BASE32":
        return _base32_encode(b)
    if m == "HEX":
        return F.lower(F.hex(b))
    if m == "NONE":
        return utf8_text(b)
    raise ValueError(f"unknown encoding {method!r}")


def decode(c: Column, method: str) -> Column:
    """Bytes of an encoded text (inverse of ``encode``); malformed input gives NULL."""
    m = method.upper().replace("STRING_", "")
    if m == "BASE64":
        return F.try_to_binary(c, F.lit("base64"))
    if m == "BASE32":
        return _base32_decode(c)
    if m == "HEX":
        return F.try_to_binary(c, F.lit("hex"))
    if m == "NONE":
        return F.encode(c, "UTF-8")
    raise ValueError(f"unknown encoding {method!r}")


def recode_columns(df: DataFrame, encodings: Mapping[str, str], keep: list[str] | None = None,
                   direction: str = "encode", output: str = "string") -> DataFrame:
    """Encode (or decode) listed fields; unlisted fields are dropped except ``keep``."""
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        if c in encodings:
            if direction == "encode":
                cols.append(encode(F.col(f"`{c}`"), encodings[c], types[c]).alias(c))
            else:
                raw = decode(F.col(f"`{c}`"), encodings[c])
                cols.append((utf8_text(raw) if output == "string" else raw).alias(c))
        elif keep and c in keep:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


# ---------------------------------------------------------------- encryption
def key_literal(key: bytes) -> Column:
    """A key as a binary literal.  It is visible in query plans; pass keys
    from a secret store at run time rather than hard-coding them."""
    return F.unhex(F.lit(key.hex()))


def encrypt(c: Column, dtype: str, key: Column, mode: str = "GCM") -> Column:
    """AES ciphertext of a value's fixed-width bytes (strings as UTF-8).

    GCM draws a fresh random IV per value and authenticates it; NULL stays NULL.
    """
    return F.aes_encrypt(to_bytes(c, dtype), key, F.lit(mode), F.lit("DEFAULT"))


def decrypt(c: Column, dtype: str, key: Column, mode: str = "GCM") -> Column:
    """Plain value of ``encrypt`` output; a value that fails authentication gives NULL."""
    return from_bytes(F.try_aes_decrypt(c, key, F.lit(mode), F.lit("DEFAULT")), dtype)


def _check_cbc(key: bytes, vector: bytes) -> None:
    if len(key) not in (16, 24, 32) or len(vector) != 16:
        raise ValueError("AES-CBC takes a key of 16, 24 or 32 bytes and a vector of 16")


def encrypt_with_vector(c: Column, dtype: str, key: bytes, vector: bytes) -> Column:
    """AES-CBC ciphertext under a vector that the caller keeps; it isn't stored with the value.

    Equal values give equal ciphertexts, so encrypted columns can be joined,
    and whoever sees them learns which values are equal.
    """
    _check_cbc(key, vector)
    sealed = F.aes_encrypt(to_bytes(c, dtype), key_literal(key), F.lit("CBC"), F.lit("PKCS"), key_literal(vector))
    return F.substring(sealed, len(vector) + 1, 1 << 30)


def decrypt_with_vector(c: Column, dtype: str, key: bytes, vector: bytes) -> Column:
    """Plain value of ``encrypt_with_vector`` output; NULL where it doesn't decrypt."""
    _check_cbc(key, vector)
    return from_bytes(F.try_aes_decrypt(F.concat(key_literal(vector), c), key_literal(key), F.lit("CBC"), F.lit("PKCS")), dtype)


# --------------------------------------------------------------- compression
def _gzip(b):
    return gzip.compress(bytes(b))


def _gunzip(b):
    return gzip.decompress(bytes(b))


def _zip(b):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("c", bytes(b))
    return buf.getvalue()


def _unzip(b):
    with zipfile.ZipFile(io.BytesIO(bytes(b))) as z:
        return b"".join(z.read(n) for n in z.namelist())


def _snappy(b):
    import pyarrow as pa
    return pa.Codec("snappy").compress(bytes(b), asbytes=True)


def _unsnappy(b):
    import pyarrow as pa
    raw = bytes(b)
    size, shift, i = 0, 0, 0
    while True:  # the raw snappy format starts with the decompressed length as a varint
        byte = raw[i]
        size |= (byte & 0x7F) << shift
        i += 1
        if byte < 0x80:
            break
        shift += 7
    return pa.Codec("snappy").decompress(raw, decompressed_size=size, asbytes=True)


_CODECS = {"GZIP": (_gzip, _gunzip), "ZIP": (_zip, _unzip), "SNAPPY": (_snappy, _unsnappy)}


def _apply(fn):
    def run(values: pd.Series) -> pd.Series:
        def one(b):
            if b is None:
                return None
            try:
                return fn(b)
            except Exception:
                return None
        return values.map(one)
    return F.pandas_udf(run, T.BinaryType())


_UDFS = {name: (_apply(c), _apply(d)) for name, (c, d) in _CODECS.items()}


def compress(c: Column, codec: str, dtype: str = "binary") -> Column:
    """Compressed bytes (SNAPPY, GZIP, ZIP with one entry named ``c``, or NONE)."""
    b = _as_bytes(c, dtype)
    name = codec.upper()
    return b if name == "NONE" else _UDFS[name][0](b)


def decompress(c: Column, codec: str) -> Column:
    """Decompressed bytes; damaged input gives NULL."""
    name = codec.upper()
    return c if name == "NONE" else _UDFS[name][1](c)
