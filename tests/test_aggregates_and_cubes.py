import math

import pytest
from pyspark.sql import functions as F

from sluice.operators import aggregate as agg
from sluice.operators import cube


def test_group_by_functions_and_nulls(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", None, 2), ("b", None, 1), ("a", 3.0, 3)],
                               "k string, v double, o int")
    out = agg.group_by(df, ["k"], [("n", "count_all", None), ("nv", "count", "v"), ("s", "sum", "v"),
                                   ("f", "first", "v"), ("l", "last", "v"), ("var", "variance", "v")],
                       order_by=["o"])
    rows = {r.k: r for r in out.collect()}
    assert (rows["a"].n, rows["a"].nv, rows["a"].s, rows["a"].f, rows["a"].l, rows["a"].var) == (3, 2, 4.0, 1.0, 3.0,
                                                                                                  2.0)
    assert (rows["b"].s, rows["b"].f, rows["b"].var) == (0.0, None, None)
    with pytest.raises(ValueError):
        agg.group_by(df, ["k"], [("v", "sum", "v")])
    with pytest.raises(ValueError):
        agg.group_by(df, ["k"], [("x", "sum", "k")])


def test_dedup_extreme_rules(spark):
    df = spark.createDataFrame([("o1", 5.0, 1, "a"), ("o1", 5.0, 2, "b"), ("o1", 1.0, 9, "c"),
                                ("o2", None, 1, "d"), ("o3", float("nan"), 1, "e"), ("o3", 9.0, 2, "f")],
                               "k string, price double, ts int, tag string")
    best = {r.k: r.tag for r in agg.dedup_extreme(df, ["k"], "price", "max", ["ts"]).collect()}
    assert best == {"o1": "b", "o3": "e"}
    low = {r.k: r.tag for r in agg.dedup_extreme(df, ["k"], "price", "min", ["ts"]).collect()}
    assert low == {"o1": "c", "o3": "f"}


def test_dedup_first_last_and_any(spark):
    df = spark.createDataFrame([(None, 2, "x"), (None, 1, "y"), ("u", 1, "z")], "k string, ts int, v string")
    first = {r.k: r.v for r in agg.dedup_first_last(df, ["k"], ["ts"], "first").collect()}
    last = {r.k: r.v for r in agg.dedup_first_last(df, ["k"], ["ts"], "last").collect()}
    assert first == {None: "y", "u": "z"} and last == {None: "x", "u": "z"}
    assert agg.dedup_any(df, ["k"]).count() == 2


def test_pivot_last_value_wins_even_if_null(spark):
    df = spark.createDataFrame([(1, "city", "Oslo", 1), (1, "city", None, 2), (1, "CITY", "X", 3),
                                (2, "zip", "9", 1), (None, "city", "Nowhere", 1), (3, "tier", "gold", 5),
                                (3, "tier", "silver", 4)], "id int, name string, value string, seq int")
    out = {r.id: (r.city, r.loyalty) for r in agg.pivot_attributes(
        df, "id", "name", "value", ["city", "tier"], ["seq"], {"tier": "loyalty"}).collect()}
    assert out == {1: (None, None), 2: (None, None), 3: (None, "gold")}


def _brute_rollup(rows, groups, resolutions):
    cells = {}
    for t, order, dims, units, gauge in rows:
        for name, gdims in groups.items():
            for res in resolutions:
                key = (name, res, (t // res) * res, *[dims[d] if d in gdims else None for d in ("store", "cur")])
                c = cells.setdefault(key, {"units": None, "best": None})
                if units is not None:
                    c["units"] = (c["units"] or 0) + units
                if gauge is not None and (c["best"] is None or (order, gauge) > c["best"]):
                    c["best"] = (order, gauge)
    return {k: (v["units"], v["best"][1] if v["best"] else None) for k, v in cells.items()}


def test_cube_rollup_matches_brute_force(spark):
    data = [(100, 100_000, {"store": "s1", "cur": "EUR"}, 2, 5.0), (130, 130_500, {"store": "s1", "cur": "USD"}, None, 7.0),
            (130, 130_500, {"store": None, "cur": "EUR"}, 1, 9.0), (3700, 3_700_000, {"store": "s1", "cur": "EUR"}, 4,
                                                                               None)]
    df = spark.createDataFrame([(t, o, d["store"], d["cur"], u, g) for t, o, d, u, g in data],
                               "t long, o long, store string, cur string, units int, gauge double")
    facts = cube.cube_facts(df, F.col("t"), ["store", "cur"], {"units": F.col("units"), "gauge": F.col("gauge")},
                            order_time=F.col("o"))
    groups = {"by_store": ["store"], "by_both": ["store", "cur"]}
    out = cube.cube_rollup(facts, groups, [60, 3600], {"units": "COUNTER", "gauge": "GAUGE"})
    got = {(r.aggregation, r.resolution, r.bucket, r.store, r.cur): (r.units, r.gauge) for r in out.collect()}
    assert got == _brute_rollup(data, {"by_store": ["store"], "by_both": ["store", "cur"]}, [60, 3600])


def test_cube_merge_is_order_free(spark):
    rows = [(10, 1, "a", 3, 7.9), (20, 2, "a", 1, 5.0), (70, 3, "a", 2, -2.5), (15, 2, "b", None, 1.0)]
    df = spark.createDataFrame(rows, "t long, o long, k string, n int, p double")
    facts = cube.cube_facts(df, F.col("t"), ["k"], {"n": F.col("n"), "p": F.col("p")}, order_time=F.col("o"))
    m = {"n": "COUNTER", "p": "GAUGE"}
    key = ["aggregation", "resolution", "bucket", "k"]
    whole = cube.cube_rollup(facts, {"g": ["k"]}, [60], m)
    parts = [cube.cube_rollup(facts.where(F.col("_order") == o), {"g": ["k"]}, [60], m, keep_gauge_time=True)
             for o in (3, 1, 2)]
    merged = cube.merge_cubes(cube.merge_cubes(parts[0], parts[1], m, key), parts[2], m, key)
    a = sorted(tuple(r) for r in cube.finish_gauges(merged, m).select(*key, "n", "p").collect())
    b = sorted(tuple(r) for r in whole.select(*key, "n", "p").collect())
    assert a == b
    assert any(math.isclose(r[-1], -2.0) for r in a)


def test_cube_query_slices(spark):
    cells = spark.createDataFrame([("g", 60, 0, "a", 5), ("g", 60, 60, "a", 7), ("g", 60, 120, "a", 1),
                                   ("h", 60, 60, "a", 100)],
                                  "aggregation string, resolution int, bucket long, k string, n long")
    out = cube.cube_query(cells, "g", 60, 60, 180, {"n": "MAX"}, ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 60, 7), ("a", 120, 1)]
