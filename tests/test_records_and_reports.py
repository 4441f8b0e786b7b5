"""Book records, reconciliation, account snapshots, pseudonyms and categories; rows are made up here."""

import json
import struct

import pytest
from pyspark.sql import functions as F

from sluice.functions import protect
from sluice.operators import features
from sluice.plans import accounts
from sluice.session import scratch_path
from tests.helpers import assert_same, duck


def test_account_snapshot_gathers_all_stores(spark, tmp_path):
    tables = {
        "db_accounts": ([(1, "A"), (2, "B"), (3, "?")], "ACCOUNT_ID long, SEGMENT string"),
        "lookup_codes": ([("segment", "A", "Gold"), ("segment", "B", ""), ("status", "?", "x")], "lookup_name string, code string, label string"),
        "purchases": ([(1, "o1", 1000), (1, "o1", 5000), (1, "o2", 3000), (None, "o3", 1), (9, "o4", 1)], "account_id long, order_ref string, ts long"),
        "store_cells": ([("x|1", "m", "clicks", struct.pack(">q", 5), 1), ("y|1", "m", "clicks", struct.pack(">q", 7), 2), ("y|1", "p", "clicks", struct.pack(">q", 9), 3),
                         ("a|2", "m", "spend", struct.pack(">d", 1.5), 1), ("a|2", "m", "clicks", b"123", 1), ("a|03", "m", "spend", struct.pack(">d", 1.5), 1)],
                        "row_key string, family string, qualifier string, cell_value binary, cell_ts long")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    base = scratch_path(spark, "snapshots")
    found = accounts.account_360_snapshot(spark, str(tmp_path), base=base)
    listed = [(r.ACCOUNT_ID, r.segment, r.n_orders, r.ms, r.clicks, r.spend) for r in found.withColumn("ms", F.unix_millis("last_purchase")).orderBy("ACCOUNT_ID").collect()]
    assert listed == [(1, "Gold", 2, 5000, 7, None), (2, None, 0, None, None, 1.5), (3, None, 0, None, None, None)]


def test_ciphertexts_under_a_given_vector(spark):
    # The published test vector of AES-128 in CBC mode.
    key, vector = bytes.fromhex("2b7e151628aed2a6abf7158809cf4f3c"), bytes(range(16))
    text = F.unhex(F.lit("6bc1bee22e409f96e93d7e117393172a"))
    first = spark.range(1).select(protect.encrypt_with_vector(text, "binary", key, vector)).first()[0]
    assert bytes(first)[:16].hex() == "7649abac8119b246cee98e9b12e9197d" and len(first) == 32
    ids = spark.range(-3, 50).withColumn("sealed", protect.encrypt_with_vector(F.col("id"), "bigint", key, vector))
    assert ids.select("sealed").distinct().count() == 53
    assert ids.where(protect.decrypt_with_vector(F.col("sealed"), "bigint", key, vector) == F.col("id")).count() == 53
    for wrong in ((key[:15], vector), (key, vector[:12])):
        with pytest.raises(ValueError):
            protect.encrypt_with_vector(F.col("id"), "bigint", *wrong)


def test_pseudonymous_totals(spark, small):
    found = accounts.pseudonymous_purchase_totals(spark, small)
    plain = found.select(protect.decrypt_with_vector(F.col("account_enc"), "bigint", accounts.PARTNER_KEY, accounts.PARTNER_VECTOR).alias("id"), "country_code", "n_lines", "quantity")
    assert_same(plain, duck(small), """SELECT a.ACCOUNT_ID AS id, COUNTRY_CODE AS country_code, count(*) AS n_lines, coalesce(sum(quantity), 0)::BIGINT AS quantity
        FROM purchases p JOIN db_accounts a ON p.account_id = a.ACCOUNT_ID GROUP BY ALL""")


def test_categories(spark, small):
    assert_same(accounts.feature_category_counts(spark, small), duck(small), accounts.FEATURE_CATEGORY_COUNTS_SQL)
    rows = spark.createDataFrame([(0.0, 1), (2.0, 2), (3.0, 3), (-1.0, 4), (0.5, 5), (float("nan"), 6), (float("inf"), 7), (None, None)], "a double, b int")
    found = features.category_counts(rows, ["b", "a"], {"a": 3})
    assert sorted(map(tuple, found.collect())) == [("a", 1, 3, 7, 5), ("b", 0, None, 7, None)]
    assert sorted(map(tuple, features.category_counts(rows.limit(0), ["a"], {"a": 3}).collect())) == [("a", 0, 3, 0, 0)]
    for wrong in ({"a": 2.5}, {"a": True}, {"c": 2}):
        with pytest.raises(ValueError):
            features.category_counts(rows, ["a"], wrong)
    with pytest.raises(ValueError):
        features.feature_columns(rows, "b", include=["a"], exclude=["b"])
