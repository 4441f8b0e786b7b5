"""Jobs that run again keep what earlier runs stored, and dirty input is routed, not fatal."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import json
from sluice.operators.custom import flat_map_rows
from sluice.operators.reshape import bytes_error, from_bytes
from sluice.session import scratch_path
from sluice.sinks.keyed import upsert
from sluice.streaming.windows import tumbling_trade_totals


def test_second_upsert_starts_from_the_first(spark):
    path = scratch_path(spark, "table")
    rows = lambda *pairs: spark.createDataFrame(pairs, "k long, v string")
    base = rows((1, "base"), (2, "base"))
    upsert(spark, base, rows((1, "first")), ["k"], ["v"], path, ["k", "v"])
    stored = upsert(spark, base, rows((2, "second")), ["k"], ["v"], path, ["k", "v"])
    assert sorted(map(tuple, stored.collect())) == [(1, "first"), (2, "second")]


def test_bytes_cut_inside_a_character(spark):
    # A made-up payload that ends within a character.
    df = spark.createDataFrame([(bytearray('{"a":"é'.encode()[:-1]),), (bytearray(b'\n{"a": 1}'),)], "payload binary")
    text = json.payload_text(F.col("payload"))
    rows = df.select(text.alias("t"), from_bytes(F.col("payload"), "string").alias("s"), bytes_error(F.col("payload"), "string").alias("bad"),
                     json.is_object(text, json.parse(text)).alias("is_object")).collect()
    assert [(r.t is None, r.s is None, r.bad, r.is_object) for r in rows] == [(True, True, True, False), (False, False, False, True)]


def test_zero_volume_has_no_price(spark):
    trades = spark.createDataFrame([(0, "A", 0, 1.5), (1, "B", 2, 1.5)], "ts long, ticker string, num int, price double")
    assert {r.ticker: r.vwap for r in tumbling_trade_totals(trades).collect()} == {"A": None, "B": 1.5}


def test_record_is_output_or_reject(spark):
    def half(record):
        yield {"y": record["x"]}
        if record["x"] == 2:
            raise ValueError("late")

    ok, rejects = flat_map_rows(spark.createDataFrame([(1,), (2,)], "x long"), half, "y long")
    assert [r.y for r in ok.collect()] == [1] and [r.x for r in rejects.collect()] == [2]
