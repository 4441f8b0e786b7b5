import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice import fs
from sluice.session import load_table, scratch_path
from sluice.sinks import keyed
from sluice.sinks.catalog import insert_into_table
from sluice.sources import files as sources


def test_read_text_offsets_and_regex(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/a/logs")
    with open(f"{root}/a/logs/x.log", "wb") as fh:
        fh.write("héllo\n\nlast line\n".encode())
    with open(f"{root}/a/other.txt", "w") as fh:
        fh.write("skip\n")
    out = sources.read_text(spark, root, r".*/logs/.*")
    assert sorted((r.offset, r.body) for r in out.collect()) == [(0, "héllo"), (7, ""), (8, "last line")]
    assert sources.read_text(spark, f"{root}/missing", ignore_missing=True).count() == 0


def test_cells_round_trip_and_bad_width(spark):
    df = spark.createDataFrame([(1, "n", 3, 2.5, True), (2, None, None, None, False)],
                               "id long, name string, c int, d double, b boolean")
    types = {"name": "string", "c": "int", "d": "double", "b": "boolean"}
    cells = keyed.rows_to_cells(df, "id", "f", types)
    assert cells.count() == 5
    rows, bad = keyed.cells_to_rows(cells, "f", types)
    assert sorted(tuple(r) for r in rows.collect()) == [("1", "n", 3, 2.5, True), ("2", None, None, None, False)]
    short = cells.withColumn("value", F.when(F.col("qualifier") == "c", F.lit(b"\x01")).otherwise(F.col("value")))
    rows, bad = keyed.cells_to_rows(short, "f", types)
    assert [r.c for r in rows.where("row_key = '1'").collect()] == [None]
    assert [(r.row_key, r.qualifier) for r in bad.collect()] == [("1", "c")]


def test_key_value_last_put_wins(spark):
    df = spark.createDataFrame([(1, "k", "a"), (2, "k", "b"), (3, None, "c"), (4, "j", None)],
                               "id int, key string, value string")
    kv, rejects = keyed.key_value_rows(df, "key", "value", ["id"])
    got = {bytes(r.key).decode(): (None if r.value is None else bytes(r.value).decode()) for r in kv.collect()}
    assert got == {"k": "b", "j": None} and rejects.count() == 1


def test_insert_needs_existing_table(spark):
    with pytest.raises(ValueError):
        insert_into_table(spark.createDataFrame([(1,)], "a int"), "no_such_table_here")


def test_upsert_with_composite_key_takes_last_change(spark):
    table = scratch_path(spark, "composite")
    base = spark.createDataFrame([(1, "a", "old"), (1, "b", "old"), (2, "a", "old")], "k1 int, k2 string, v string")
    changes = spark.createDataFrame([(1, "a", "first", 1), (1, "a", "second", 2), (3, "c", "new", 1),
                                     (None, "x", "bad", 9)], "k1 int, k2 string, v string, seq int")
    out = keyed.upsert(spark, base, changes, ["k1", "k2"], ["seq"], table, ["k1", "k2", "v"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", "second"), (1, "b", "old"), (2, "a", "old"),
                                                       (3, "c", "new")]
