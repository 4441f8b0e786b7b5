"""Document fingerprints that stay comparable between texts of very unequal length.

A fingerprint keeps every hash of five-word shingles that lies in the lowest
fixed fraction of the hash range, so it grows with its text, and at least a
fixed number of the smallest ones, so short texts are kept whole.  Merging the
fingerprints of two texts gives the fingerprint of all their shingles.  Two
fingerprints are compared in the range of hashes that both cover.  All steps
are built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
FRACTION = 1 / 4
# The smallest hashes that are kept even above the fraction.
LEAST_HASHES = 128

# Documents that one task puts in order, and the most ranges of ids they are split into.
BUCKET_ROWS = 20_000
MOST_BUCKETS = 4096


def _lowest(hashes: str | Column, fraction: float) -> Column:
    """The part of sorted, distinct hashes that a fingerprint keeps."""
    most = -(1 << 63) + int(fraction * (1 << 64))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(F.filter(hashes, lambda h: h < most)), F.lit(LEAST_HASHES)))


def add_fingerprint(documents: DataFrame, text: str, name: str, fraction: float = FRACTION, size: int = SHINGLE) -> DataFrame:
    """Append the sorted array of retained shingle hashes of column ``text`` as ``name``.

    A text of fewer words is one shingle.  Only null texts and texts without
    words have an empty fingerprint.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    hashed = documents.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w))).withColumn("_n", F.size("_words"))
    shingle = lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(size)])
    shingles = F.when(F.col("_n") > 0, F.transform(F.sequence(F.lit(0), F.greatest(F.col("_n") - size, F.lit(0))), shingle))
    every = hashed.withColumn("_all", F.sort_array(F.array_distinct(shingles)))
    return every.withColumn(name, F.coalesce(_lowest("_all", fraction), F.array().cast("array<bigint>"))).drop("_words", "_n", "_all")


def merged(a: str, b: str, fraction: float = FRACTION) -> Column:
    """The fingerprint of the shingles of both texts together."""
    return _lowest(F.sort_array(F.array_union(a, b)), fraction)


def _covered(a: str, b: str) -> Column:
    """How many hashes of ``a`` lie in the range that ``b`` covers: all hashes for a text kept whole, else up to its last."""
    return F.when(F.size(b) < LEAST_HASHES, F.size(a)).otherwise(F.size(F.filter(a, lambda h: h <= F.get(b, F.size(b) - 1))))


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles that two texts have in common, of all shingles of either; 1 for two empty ones."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(common / F.nullif(_covered(a, b) + _covered(b, a) - common, F.lit(0)), F.lit(1.0)).cast("double")


def containment(a: str, b: str) -> Column:
    """Estimated share of the first text's shingles that the second contains; 1 if the first is empty.

    Null if it can't be told, because no hash of a very short first text lies
    in the range that the fingerprint of a long second one covers.
    """
    share = F.size(F.array_intersect(a, b)) / F.nullif(_covered(a, b), F.lit(0))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(share).cast("double")


def printed(fingerprint: str) -> Column:
    """A fingerprint as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(documents: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Append ``next_<column>`` of the document that follows in descending order of ``key``; the first follows the last.

    The whole-number key is cut into ranges at keys that occur, so that each
    range's first row is known by its key; that row is also dealt to the range
    before as its end.  Documents move once and no task sees more than its
    range.  Null keys come last; equal keys are ordered by their carried
    columns' hash.
    """
    ordered = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    rows = documents.count()
    if not rows:
        return documents.select("*", *[F.col(c).alias(f"next_{c}") for c in carried])
    buckets = min(MOST_BUCKETS, -(-rows // BUCKET_ROWS))
    cuts, top = documents.select(ordered.alias("k")).agg(
        F.percentile_approx("k", [i / buckets for i in range(1, buckets)] or [1.0], max(10_000, 20 * buckets)), F.max("k")).first()
    heads = sorted({*cuts, top})
    step = max(1, int(len(heads) ** 0.5))
    fine = F.array(*map(F.lit, heads))
    coarse = F.array(*map(F.lit, heads[step - 1:: step]))
    # How many heads lie below the key: whole steps first, then within one step.
    whole = F.size(F.filter(coarse, lambda h: h < F.col("_key"))) * step
    within = F.size(F.filter(F.slice(fine, F.col("_whole") + 1, F.lit(step)), lambda h: h < F.col("_key")))
    dealt = (documents.withColumn("_key", ordered).withColumn("_whole", whole).withColumn("_range", F.col("_whole") + within)
             .withColumn("_first", F.element_at(fine, F.col("_range") + 1) == F.col("_key"))
             .withColumn("_copy", F.explode(F.when(F.col("_first"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
             .withColumn("_range", (F.col("_range") + F.col("_copy")) % len(heads)))
    order = Window.partitionBy("_range").orderBy("_copy", F.desc("_key"), F.xxhash64(*carried))
    return (dealt.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in carried]).where("_copy = 0")
            .drop("_key", "_whole", "_range", "_first", "_copy"))
