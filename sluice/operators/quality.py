"""Data-quality rules and the validator.

Rules are boolean Columns that are true for a *valid* value.  Every rule is
NULL-safe: a NULL input gives ``False`` (except ``is_blank``, which is true for
NULL by definition).  ``validate`` runs an ordered list of rules in one CASE
chain, so all of them are evaluated inside whole-stage codegen in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.errors import ERROR_COL, error_struct, split
from sluice.functions.datetime import is_real_date


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _whole(pattern: str) -> str:
    return rf"\A(?:{pattern})\z"


# ---------------------------------------------------------------- text rules
def is_blank(c: Column) -> Column:
    """NULL, empty, or only spaces, tabs, newlines and carriage returns."""
    return F.coalesce(c.rlike(r"\A[ \t\n\r]*\z"), F.lit(True))


def matches_regex(c: Column, pattern: str) -> Column:
    """The whole string matches ``pattern`` (Java regex)."""
    return _false_if_null(c.rlike(_whole(pattern)))


def max_length(c: Column, n: int) -> Column:
    return _false_if_null(F.char_length(c) <= n)


def min_length(c: Column, n: int) -> Column:
    return _false_if_null(F.char_length(c) >= n)


# ------------------------------------------------------------- numeric rules
def in_range(c: Column, low, high) -> Column:
    """``low <= c <= high``; NaN is outside every range."""
    return _false_if_null(c.between(low, high) & ~F.isnan(c.cast("double")))


def max_value(c: Column, high) -> Column:
    return _false_if_null((c <= high) & ~F.isnan(c.cast("double")))


def min_value(c: Column, low) -> Column:
    return _false_if_null((c >= low) & ~F.isnan(c.cast("double")))


# ------------------------------------------------------------ parsable rules
_INTEGER_TEXT = r"[+-]?[0-9]+"


def is_long(c: Column) -> Column:
    return _false_if_null(c.rlike(_whole(_INTEGER_TEXT)) & (c).try_cast("bigint").isNotNull())


def is_int(c: Column) -> Column:
    return _false_if_null(c.rlike(_whole(_INTEGER_TEXT)) & (c).try_cast("int").isNotNull())


def is_short(c: Column) -> Column:
    return _false_if_null(c.rlike(_whole(_INTEGER_TEXT)) & (c).try_cast("smallint").isNotNull())


def is_date_mdy(c: Column) -> Column:
    """Strict ``M/d/yyyy``: 1-2 digit month and day, 4-digit year, a real date."""
    pat = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    shaped = _false_if_null(c.rlike(pat))
    m = F.regexp_extract(c, pat, 1)
    d = F.regexp_extract(c, pat, 2)
    y = F.regexp_extract(c, pat, 3)
    return shaped & F.when(shaped, is_real_date(y, m, d)).otherwise(F.lit(False))


# ------------------------------------------------------------ checksum rules
# Issuer prefixes and lengths accepted as card numbers: Visa (4, 13 or 16
# digits), MasterCard (51-55, 16), American Express (34 or 37, 15),
# Discover (6011 or 65, 16).
CARD_PATTERN = r"4[0-9]{12}(?:[0-9]{3})?|5[1-5][0-9]{14}|3[47][0-9]{13}|6011[0-9]{12}|65[0-9]{14}"


def luhn_ok(digits: Column) -> Column:
    """Luhn checksum of a digit string: from the right, double every second digit."""
    rev = F.reverse(digits)

    def term(acc, i):
        d = F.substring(rev, i + 1, 1).cast("int")
        doubled = F.when(d * 2 > 9, d * 2 - 9).otherwise(d * 2)
        return acc + F.when(i % 2 == 1, doubled).otherwise(d)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), term)
    return total % 10 == 0


def is_credit_card(c: Column) -> Column:
    shaped = _false_if_null(c.rlike(_whole(CARD_PATTERN)))
    return shaped & F.when(shaped, luhn_ok(c)).otherwise(F.lit(False))


def is_isbn13(c: Column) -> Column:
    shaped = _false_if_null(c.rlike(r"\A[0-9]{13}\z"))
    total = F.aggregate(F.sequence(F.lit(0), F.lit(12)), F.lit(0),
                        lambda acc, i: acc + F.substring(c, i + 1, 1).cast("int") * F.when(i % 2 == 0, 1).otherwise(3))
    return shaped & F.when(shaped, total % 10 == 0).otherwise(F.lit(False))


def is_isbn10(c: Column) -> Column:
    shaped = _false_if_null(c.rlike(r"\A[0-9]{9}[0-9X]\z"))

    def value(i):
        ch = F.substring(c, i + 1, 1)
        return F.when(ch == "X", F.lit(10)).otherwise((ch).try_cast("int"))

    total = F.aggregate(F.sequence(F.lit(0), F.lit(9)), F.lit(0), lambda acc, i: acc + value(i) * (F.lit(10) - i))
    return shaped & F.when(shaped, total % 11 == 0).otherwise(F.lit(False))


def is_isbn(c: Column) -> Column:
    return is_isbn13(c) | is_isbn10(c)


# ------------------------------------------------------------- address rules
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?"
EMAIL_PATTERN = rf"[A-Za-z0-9._%+-]+@(?:{_LABEL}\.)+[A-Za-z]{{2,}}"
URL_PATTERN = rf"(?:https?|ftp)://{_LABEL}(?:\.{_LABEL})*(?::[0-9]{{1,5}})?(?:[/?#][!-~]*)?"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9][0-9]|[0-9])"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_H = r"[0-9A-Fa-f]{1,4}"
IPV6_PATTERN = "|".join([
    rf"(?:{_H}:){{7}}{_H}",
    rf"(?:{_H}:){{1,7}}:",
    rf"(?:{_H}:){{1,6}}:{_H}",
    rf"(?:{_H}:){{1,5}}(?::{_H}){{1,2}}",
    rf"(?:{_H}:){{1,4}}(?::{_H}){{1,3}}",
    rf"(?:{_H}:){{1,3}}(?::{_H}){{1,4}}",
    rf"(?:{_H}:){{1,2}}(?::{_H}){{1,5}}",
    rf"{_H}:(?::{_H}){{1,6}}",
    rf":(?:(?::{_H}){{1,7}}|:)",
    rf"(?:{_H}:){{6}}{IPV4_PATTERN}",
    rf"::(?:[Ff]{{4}}:)?{IPV4_PATTERN}",
    rf"(?:{_H}:){{1,5}}:{IPV4_PATTERN}",
])


def is_email(c: Column) -> Column:
    return matches_regex(c, EMAIL_PATTERN)


def is_url(c: Column) -> Column:
    return matches_regex(c, URL_PATTERN)


def is_ipv4(c: Column) -> Column:
    return matches_regex(c, IPV4_PATTERN)


def is_ipv6(c: Column) -> Column:
    return matches_regex(c, IPV6_PATTERN)


def is_ip(c: Column) -> Column:
    return is_ipv4(c) | is_ipv6(c)


# -------------------------------------------------------------- domain rules
TLD_KINDS = ("country", "generic", "infrastructure", "local")


def email_tld(c: Column) -> Column:
    """Lower-cased last label of the domain after the last '@', NULL without '@' or dot."""
    domain = F.substring_index(c, "@", -1)
    has = c.contains("@") & domain.contains(".")
    return F.when(has, F.lower(F.substring_index(domain, ".", -1)))


def classify_tlds(df: DataFrame, tld_col: str, tld_kinds: DataFrame, code_col: str = "code",
                  kind_col: str = "label") -> DataFrame:
    """Add ``tld_known`` and one ``is_<kind>`` flag per kind from a (tld, kind) table.

    The TLD table is small and fixed, so the planner broadcasts it; the join is
    on the lower-cased code.
    """
    kinds = (tld_kinds.select(F.lower(F.col(code_col)).alias("_tld"), F.col(kind_col).alias("_kind"))
             .groupBy("_tld").agg(F.max("_kind").alias("_kind")))
    joined = df.join(kinds, F.col(tld_col) == F.col("_tld"), "left")
    flags = [F.coalesce(F.col("_tld").isNotNull(), F.lit(False)).alias("tld_known")]
    flags += [F.coalesce(F.col("_kind") == k, F.lit(False)).alias(f"is_{k}") for k in TLD_KINDS]
    return joined.select(*[F.col(c) for c in df.columns], *flags)


# ------------------------------------------------------------------ validator
Rule = tuple[Column, int, str]


def first_failure(rules: Sequence[Rule], stage: str) -> Column:
    """``_error`` of the first rule whose predicate is false or NULL, else NULL."""
    if not rules:
        raise ValueError("validate needs at least one rule")
    chain = None
    for predicate, code, message in rules:
        failed = ~F.coalesce(predicate, F.lit(False))
        err = error_struct(code, message, stage)
        chain = F.when(failed, err) if chain is None else chain.when(failed, err)
    return chain


def validate(df: DataFrame, rules: Sequence[Rule], stage: str = "validate") -> tuple[DataFrame, DataFrame]:
    """Run ordered rules; return ``(valid rows unchanged, rejects with _error)``."""
    return split(df.withColumn(ERROR_COL, first_failure(rules, stage)), once=False)
