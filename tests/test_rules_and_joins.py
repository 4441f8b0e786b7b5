import pytest
from pyspark.sql import functions as F

from sluice.operators import joins, quality


def _flags(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_email_rule(spark):
    values = ["a@x.example", "A.B+c@sub.x.io", "no-at.example", "a@@x.example", "a@x", "ü@x.example", None, "a@x.e"]
    assert _flags(spark, values, quality.is_email) == [True, True, False, False, False, False, False, False]


def test_url_and_ip_rules(spark):
    urls = ["https://shop.example/a?b=1", "ftp://h.example:21/x", "www.example.com", "http://", None]
    assert _flags(spark, urls, quality.is_url) == [True, True, False, False, False]
    v4 = ["10.0.0.1", "255.255.255.255", "256.1.1.1", "1.2.3", "01.2.3.4", None]
    assert _flags(spark, v4, quality.is_ipv4) == [True, True, False, False, False, False]
    v6 = ["::1", "2001:db8::8a2e:370:7334", "fe80::", "1:2:3:4:5:6:7:8", "1::2::3", "12345::", "::ffff:10.0.0.1"]
    assert _flags(spark, v6, quality.is_ipv6) == [True, True, True, True, False, False, True]


def test_card_and_isbn_rules(spark):
    cards = ["4111111111111111", "4111111111111112", "5500005555555559", "378282246310005", "6011111111111117",
             "4111 1111 1111 1111", "", None, "1234567812345670"]
    assert _flags(spark, cards, quality.is_credit_card) == [True, False, True, True, True, False, False, False,
                                                             False]
    isbns = ["9780306406157", "9780306406158", "0306406152", "080442957X", "0306406153", None, "978030640615"]
    assert _flags(spark, isbns, quality.is_isbn) == [True, False, True, True, False, False, False]


def test_parsable_rules(spark):
    texts = ["12", "+7", "-32768", "32768", "2147483648", "9223372036854775808", " 1", "1-2", "", None]
    assert _flags(spark, texts, quality.is_short) == [True, True, True, False, False, False, False, False, False,
                                                       False]
    assert _flags(spark, texts, quality.is_int) == [True, True, True, True, False, False, False, False, False, False]
    assert _flags(spark, texts, quality.is_long) == [True, True, True, True, True, False, False, False, False, False]
    dates = ["1/2/1988", "12/31/1999", "2/29/2024", "2/29/2023", "2/30/1990", "1/2-1988", "1988-01-02", "13/1/2000",
             "001/2/1988", None]
    assert _flags(spark, dates, quality.is_date_mdy) == [True, True, True, False, False, False, False, False, False,
                                                          False]


def test_text_rules(spark):
    assert _flags(spark, [None, "", " \t\r\n", " x "], quality.is_blank) == [True, True, True, False]
    assert _flags(spark, ["abc1234", "abc12345", "äbc1234", None, "abc1234\n"],
                  lambda c: quality.matches_regex(c, "[a-z]+[0-9]{4}")) == [True, False, False, False, False]


def test_validator_first_failure_and_split(spark):
    df = spark.createDataFrame([(1, None, 5.0), (2, "n", -1.0), (3, "n", 5.0), (4, "", None)],
                               "id int, name string, amount double")
    rules = [(~quality.is_blank(F.col("name")), 1, "blank"), (quality.min_value(F.col("amount"), 0), 2, "neg")]
    ok, bad = quality.validate(df, rules, "stage")
    assert [r.id for r in ok.collect()] == [3]
    assert sorted((r.id, r._error.code, r._error.stage) for r in bad.collect()) == [
        (1, 1, "stage"), (2, 2, "stage"), (4, 1, "stage")]
    assert ok.count() + bad.count() == df.count()


def test_inner_join_null_keys(spark):
    a = spark.createDataFrame([(1, "a"), (None, "n"), (2, "b")], "k int, x string")
    b = spark.createDataFrame([(1, "p"), (1, "q"), (None, "m")], "k int, y string")
    sel = [("a", "x", "x"), ("b", "y", "y")]
    rows = sorted(tuple(r) for r in joins.join_inner({"a": a, "b": b}, {"a": ["k"], "b": ["k"]}, sel).collect())
    assert rows == [("a", "p"), ("a", "q")]
    safe = joins.join_inner({"a": a, "b": b}, {"a": ["k"], "b": ["k"]}, sel, null_safe=True).collect()
    assert ("n", "m") in [tuple(r) for r in safe]


def test_full_outer_keeps_keys_only_in_later_inputs(spark):
    a = spark.createDataFrame([(1,)], "k int")
    b = spark.createDataFrame([(2, "b")], "k int, vb string")
    c = spark.createDataFrame([(2, "c"), (3, "c3")], "k int, vc string")
    out = joins.join_full_outer({"a": a, "b": b, "c": c}, {"a": ["k"], "b": ["k"], "c": ["k"]},
                                [(joins.KEY, "0", "k"), ("a", "k", "ak"), ("b", "vb", "vb"), ("c", "vc", "vc")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, None, None), (2, None, "b", "c"), (3, None, None, "c3")]


def test_join_rejects_duplicate_output_names(spark):
    a = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        joins.join_inner({"a": a, "b": a}, {"a": ["k"], "b": ["k"]}, [("a", "k", "x"), ("b", "k", "x")])


def test_map_values_defaults(spark):
    df = spark.createDataFrame([(1, "US"), (2, None), (3, ""), (4, "ZZ"), (5, "XX"), (6, "us")], "id int, c string")
    lk = spark.createDataFrame([("US", "United States"), ("XX", ""), ("ZZ", None)], "code string, label string")
    out = joins.map_values(df, "c", lk, "country", "UNKNOWN")
    assert out.columns == ["id", "country"]
    assert dict((r.id, r.country) for r in out.collect()) == {
        1: "United States", 2: "UNKNOWN", 3: "UNKNOWN", 4: "UNKNOWN", 5: "UNKNOWN", 6: "UNKNOWN"}


def test_lookup_map_leaves_out_misses(spark):
    df = spark.createDataFrame([(1, "US", "R"), (2, None, "Q"), (3, "R", "R")], "id int, a string, b string")
    lk = spark.createDataFrame([("US", "United States"), ("R", "Retail")], "code string, label string")
    out = {r.id: r.labels for r in joins.lookup_map(df, [F.col("a"), F.col("b")], lk, "labels").collect()}
    assert out == {1: {"US": "United States", "R": "Retail"}, 2: {}, 3: {"R": "Retail"}}
