"""Spelling variants: words that differ by one letter, grouped under the commonest of them.

Near words are found with asymmetric chunks.  One word of a pair contributes
its two halves; the other contributes the grams of the same size at every
place where a half can turn up after one edit, which moves the second half by
one letter at most.  An edit damages one half only, so the other half is
shared.  Of the damaged half, one half again is intact; it joins the key, so
that words which merely start or end alike are seldom compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import scratch_path

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``word`` for every run of Latin letters; only A-Z are lower-cased.

    Null texts and texts without letters have no rows.
    """
    found = documents.select(F.col(key), F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("word"))
    # lower() would also change accented capitals; it is faster where there are none.
    plain = F.octet_length("word") == F.char_length("word")
    return found.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", CAPITALS, SMALL)))


def count_words(words: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number of rows ``n``, for words that are long and frequent enough."""
    return (words.where(F.char_length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def chunk_keys(word: Column, length: Column) -> Column:
    """What an edit of a word of ``length`` letters leaves, for each quarter that it may damage.

    ``word`` is that word itself, or one that is a letter longer: the part
    behind the edit is counted from the end and so follows the shift.
    """
    half = F.floor(length / 2).cast("int")
    first, last = F.floor(half / 2).cast("int"), F.floor((length - half) / 2).cast("int")
    # Letters kept before and after the damaged quarter.
    kept = [(half + last, F.lit(0)), (half, length - half - last), (first, length - half), (F.lit(0), length - first)]
    return F.array(*[F.xxhash64(F.lit(i), length, F.left(word, before), F.right(word, after)) for i, (before, after) in enumerate(kept)])


def near_words(counted: DataFrame) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced letter apart, in both directions.

    Columns: ``word``, ``n``, ``near``, ``near_n``.
    """
    length = F.char_length("word")
    chunks = counted.select("word", "n", length.alias("length"), F.explode(chunk_keys(F.col("word"), length)).alias("key"))
    grams = counted.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(F.concat(
        chunk_keys(F.col("word"), length), chunk_keys(F.col("word"), length - 1))).alias("key"))
    # Words of one length meet in both roles; one of the two is enough.
    ordered = (F.char_length("near") > F.col("length")) | (F.col("near") > F.col("word"))
    # The table of words is small as a file, but has several rows of keys a word here: too many to broadcast.
    pairs = (chunks.join(grams.hint("merge"), "key").where(ordered & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where a walk from word to form ends; ``forms`` holds ``word`` and ``form``.

    Each round doubles the steps taken, so chains of a million steps take
    twenty.  Forms must not run in circles.
    """
    spark = forms.sparkSession
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        path = scratch_path(spark, "roots")
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        reached.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(path)
        reached = spark.read.parquet(path)
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")


def group_variants(counted: DataFrame, dominance: int = 2) -> DataFrame:
    """Find the form of every word: its commonest near word, if ``dominance`` times as common.

    ``counted`` holds distinct words and their counts ``n``.  Returns ``word``,
    ``form`` (null if there is none), ``root`` (the end of the chain of forms;
    the word itself without a form), ``n``, ``n_near`` (number of near words)
    and ``form_n``.  Among equally common near words the first in code-point
    order is taken.  An empty table gives an empty one.
    """
    spark = counted.sparkSession
    path = scratch_path(spark, "words")
    counted.select("word", "n").write.parquet(path)
    counted = spark.read.parquet(path)
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    common = -F.col("best.less") >= dominance * F.col("n")
    path = scratch_path(spark, "forms")
    (counted.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")).write.parquet(path))
    found = spark.read.parquet(path)
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
