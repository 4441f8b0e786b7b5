"""Round trips: wide rows to long attributes and back, typed rows to byte cells and back."""

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from sluice.operators import aggregate as agg
from sluice.operators import reshape
from sluice.sinks import keyed

TEXT = st.one_of(st.none(), st.text(alphabet="ab é\t", max_size=4))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=6))
def test_unpivot_then_pivot(spark, values):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    long = reshape.unpivot_attributes(df, {"id": "id"}, {"a": "a", "b": "b"}).withColumn("seq", F.lit(0))
    wide = agg.pivot_attributes(long, "id", "attribute", "value", ["a", "b"], ["seq"])
    got = {r.id: (r.a, r.b) for r in wide.collect()}
    want = {i: (a, b) for i, a, b in rows if a is not None or b is not None}
    assert got == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-2 ** 31, 2 ** 31 - 1)),
                          st.one_of(st.none(), st.floats(allow_nan=False)), st.one_of(st.none(), st.booleans()),
                          TEXT), min_size=1, max_size=5))
def test_rows_to_cells_and_back(spark, values):
    rows = [(i, *v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, n int, d double, b boolean, s string")
    types = {"n": "int", "d": "double", "b": "boolean", "s": "string"}
    cells = keyed.rows_to_cells(df, "id", "f", types)
    back, bad = keyed.cells_to_rows(cells, "f", types)
    assert bad.count() == 0
    got = {int(r.row_key): (r.n, r.d, r.b, r.s) for r in back.collect()}
    assert got == {r[0]: tuple(r[1:]) for r in rows if any(x is not None for x in r[1:])}
