import datetime
import decimal
import math
import os

import duckdb


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _value(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = float(f"{v:.9g}")
        return int(r) if r.is_integer() and abs(r) < 2 ** 53 else r
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return sorted((str(k), str(_value(x))) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return [_value(x) for x in v]
    return v


def normalized(rows) -> list[tuple]:
    return sorted(tuple(str(_value(v)) for v in row) for row in rows)


def assert_same(spark_df, con, sql):
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    expected = cursor.fetchall()
    cols = spark_df.columns
    assert set(cols) <= set(names), (cols, names)
    index = [names.index(c) for c in cols]
    a = normalized(tuple(r) for r in spark_df.collect())
    b = normalized(tuple(row[i] for i in index) for row in expected)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first: {diff}")
