"""Jobs over the purchase export and the account table.

Each job takes the folder holding the input tables and returns the result
DataFrame without running it, so callers can write, show or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import aggregate as agg
from sluice.operators import joins, quality
from sluice.session import load_table
from sluice.sinks.errors import store_errors

PURCHASE_COLUMNS = ["ts", "user", "item", "price", "quantity", "account_id", "order_ref", "store", "currency"]


def lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The ``(code, label)`` rows of one named lookup."""
    return load_table(spark, folder, "lookup_codes").where(F.col("lookup_name") == name).select("code", "label")


def price_rules():
    """Ordered validity rules for a purchase line: (predicate, code, message)."""
    return [
        (quality.in_range(F.col("price"), 0.01, 10000.0), 1, "price missing, NaN or outside [0.01, 10000]"),
        (quality.min_value(F.col("quantity"), 1), 2, "quantity missing or below 1"),
    ]


def accounts_with_country(spark: SparkSession, folder: str, columns=("ACCOUNT_ID", "SEGMENT")) -> DataFrame:
    """Accounts with ``country`` = label of COUNTRY_CODE, 'UNKNOWN' when absent."""
    accounts = load_table(spark, folder, "db_accounts").select(*columns, "COUNTRY_CODE")
    mapped = joins.map_values(accounts, "COUNTRY_CODE", lookup(spark, folder, "country"), "country", "UNKNOWN")
    return mapped


def valid_purchase_revenue_by_country(spark: SparkSession, folder: str, errors_path: str | None = None) -> DataFrame:
    """Orders and revenue per (country, segment) over valid purchase lines.

    Lines are validated first (rejects go to the error dataset and are counted
    under the observation ``invalid_purchase_lines``); valid lines are
    pre-aggregated per (account, order) so the join to accounts moves one row
    per order instead of one per line, then totalled per country and segment.
    """
    purchases = load_table(spark, folder, "purchases").select("account_id", "order_ref", "price", "quantity")
    valid, rejects = quality.validate(purchases, price_rules(), stage="validate_price")
    store_errors(spark, errors_path, rejects.observe("invalid_purchase_lines", F.count(F.lit(1)).alias("invalid_lines")))
    per_order = (valid.where(F.col("account_id").isNotNull())
                 .groupBy("account_id", "order_ref")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.sum(F.round(F.col("price") * F.col("quantity") * 100).cast("bigint")).alias("cents")))
    accounts = accounts_with_country(spark, folder)
    joined = per_order.join(accounts, per_order.account_id == accounts.ACCOUNT_ID, "inner")
    return (joined.groupBy("country", F.col("SEGMENT").alias("segment"))
            .agg(F.sum("n_lines").cast("bigint").alias("n_lines"),
                 F.countDistinct("order_ref").alias("n_orders"),
                 F.sum("cents").cast("bigint").alias("revenue_cents")))


def invalid_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected purchase lines with their rule code, message and stage."""
    purchases = load_table(spark, folder, "purchases")
    _valid, rejects = quality.validate(purchases, price_rules(), stage="validate_price")
    return rejects


VALID_PURCHASE_REVENUE_SQL = """
SELECT CASE WHEN a.COUNTRY_CODE IS NULL OR a.COUNTRY_CODE = '' OR l.label IS NULL OR l.label = ''
            THEN 'UNKNOWN' ELSE l.label END AS country,
       a.SEGMENT AS segment,
       count(*) AS n_lines,
       count(DISTINCT p.order_ref) AS n_orders,
       CAST(sum(CAST(round(p.price * p.quantity * 100) AS BIGINT)) AS BIGINT) AS revenue_cents
FROM purchases p
JOIN db_accounts a ON p.account_id = a.ACCOUNT_ID
LEFT JOIN (SELECT code, label FROM lookup_codes WHERE lookup_name = 'country') l ON a.COUNTRY_CODE = l.code
WHERE p.price IS NOT NULL AND NOT isnan(p.price) AND p.price BETWEEN 0.01 AND 10000
  AND p.quantity IS NOT NULL AND p.quantity >= 1
GROUP BY 1, 2
"""


def group_by_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, sum, mean, extremes and sample spread of price per item."""
    purchases = load_table(spark, folder, "purchases").select("item", "price")
    return agg.group_by(purchases, ["item"], [
        ("n_rows", "count_all", None), ("n_price", "count", "price"), ("sum_price", "sum", "price"),
        ("avg_price", "avg", "price"), ("min_price", "min", "price"), ("max_price", "max", "price"),
        ("var_price", "variance", "price"), ("stddev_price", "stddev", "price")])


GROUP_BY_ITEM_STATS_SQL = """
SELECT item, count(*) AS n_rows, count(price) AS n_price, coalesce(sum(price), 0.0) AS sum_price,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       var_samp(price) AS var_price, stddev_samp(price) AS stddev_price
FROM purchases GROUP BY item
"""


def agg_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, price and store of the first and last purchase line.

    Order: ts, order_ref, item, then price (NULL first); the whole ordering
    key plus the store is one struct, so ``min``/``max`` pick a single row.
    """
    p = load_table(spark, folder, "purchases")
    key = F.struct("ts", "order_ref", "item", "price", "store")
    out = p.groupBy("account_id").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    return out.select("account_id", F.col("_first.price").alias("first_price"), F.col("_last.price").alias("last_price"),
                      F.col("_first.store").alias("first_store"), F.col("_last.store").alias("last_store"))


AGG_FIRST_LAST_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY ts, order_ref, item, price NULLS FIRST,
                                store NULLS FIRST) AS rf,
            row_number() OVER (PARTITION BY account_id ORDER BY ts DESC, order_ref DESC, item DESC,
                                price DESC NULLS LAST, store DESC NULLS LAST) AS rl
  FROM purchases)
SELECT account_id, max(CASE WHEN rf = 1 THEN price END) AS first_price,
       max(CASE WHEN rl = 1 THEN price END) AS last_price,
       max(CASE WHEN rf = 1 THEN store END) AS first_store, max(CASE WHEN rl = 1 THEN store END) AS last_store
FROM o GROUP BY account_id
"""


def distinct_user_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, item) pairs as stored."""
    return agg.distinct(load_table(spark, folder, "purchases"), ["user", "item"])


DISTINCT_USER_ITEMS_SQL = "SELECT DISTINCT user, item FROM purchases"


def dedup_any(spark: SparkSession, folder: str) -> DataFrame:
    """One whole purchase row per order_ref."""
    return agg.dedup_any(load_table(spark, folder, "purchases"), ["order_ref"])


def dedup_extreme(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the whole row with the highest price (ties: latest ts, item, quantity)."""
    return agg.dedup_extreme(load_table(spark, folder, "purchases"), ["order_ref"], "price", "max",
                             tiebreak=["ts", "item", "quantity"])


DEDUP_EXTREME_SQL = """
SELECT ts, user, item, price, quantity, account_id, order_ref, store, currency FROM (
  SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY price DESC, ts DESC, item DESC,
      quantity DESC NULLS LAST, user DESC NULLS LAST, account_id DESC NULLS LAST,
      store DESC NULLS LAST, currency DESC) AS rn
  FROM purchases WHERE price IS NOT NULL) WHERE rn = 1
"""


def dedup_first_last(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the earliest and the latest whole row by (ts, order_ref, item)."""
    p = load_table(spark, folder, "purchases")
    order = ["ts", "order_ref", "item"]
    return agg.dedup_first_and_last(p, ["user"], order, "pick")


DEDUP_FIRST_LAST_SQL = """
SELECT ts, user, item, price, quantity, account_id, order_ref, store, currency, pick FROM (
  SELECT *, 'first' AS pick, row_number() OVER (PARTITION BY user ORDER BY ts, order_ref, item,
      price NULLS FIRST, quantity NULLS FIRST, account_id NULLS FIRST, store NULLS FIRST, currency) AS rn
  FROM purchases
  UNION ALL
  SELECT *, 'last' AS pick, row_number() OVER (PARTITION BY user ORDER BY ts DESC, order_ref DESC, item DESC,
      price DESC NULLS LAST, quantity DESC NULLS LAST, account_id DESC NULLS LAST, store DESC NULLS LAST,
      currency DESC) AS rn
  FROM purchases) WHERE rn = 1
"""


def purchase_counts_by_user_and_item(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Purchases per user and per item from a single scan and a single shuffle.

    Each line is expanded to its (dimension, value) pairs before the
    aggregate, so both group-bys share one scan and one exchange; the result is
    written once, partitioned by dimension, which gives one table (folder)
    per dimension.  Returns the two tables read back.
    """
    from sluice.session import scratch_path

    p = load_table(spark, folder, "purchases").select("user", "item", "price")
    pairs = F.explode(F.array(F.struct(F.lit("user").alias("dimension"), F.col("user").alias("group_value")),
                              F.struct(F.lit("item").alias("dimension"), F.col("item").alias("group_value"))))
    counted = (p.select(pairs.alias("_d"), "price")
               .groupBy(F.col("_d.dimension").alias("dimension"), F.col("_d.group_value").alias("group_value"))
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count("price").alias("n_priced"),
                    F.coalesce(F.sum("price"), F.lit(0.0)).alias("total_price")))
    target = output or scratch_path(spark, "purchase_counts")
    counted.write.mode("overwrite").partitionBy("dimension").parquet(target)
    per_user = spark.read.parquet(f"{target}/dimension=user").withColumn("dimension", F.lit("user"))
    per_item = spark.read.parquet(f"{target}/dimension=item").withColumn("dimension", F.lit("item"))
    return per_user.unionByName(per_item).select("dimension", "group_value", "n_rows", "n_priced", "total_price")


PURCHASE_COUNTS_SQL = """
SELECT 'user' AS dimension, user AS group_value, count(*) AS n_rows, count(price) AS n_priced,
       coalesce(sum(price), 0.0) AS total_price FROM purchases GROUP BY user
UNION ALL
SELECT 'item', item, count(*), count(price), coalesce(sum(price), 0.0) FROM purchases GROUP BY item
"""


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase lines with the name and country code of their account."""
    from sluice.operators.joins import join_inner as inner

    return inner({"p": load_table(spark, folder, "purchases"), "a": load_table(spark, folder, "db_accounts")},
                 {"p": ["account_id"], "a": ["ACCOUNT_ID"]},
                 [("p", "order_ref", "order_ref"), ("p", "item", "item"), ("p", "price", "price"),
                  ("p", "account_id", "account_id"), ("a", "NAME", "name"), ("a", "COUNTRY_CODE", "country_code")])


JOIN_INNER_SQL = """
SELECT p.order_ref, p.item, p.price, p.account_id, a.NAME AS name, a.COUNTRY_CODE AS country_code
FROM purchases p JOIN db_accounts a ON p.account_id = a.ACCOUNT_ID
"""


def join_required(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase line, with its account's name and segment when there is one."""
    from sluice.operators.joins import join_required as required

    return required({"p": load_table(spark, folder, "purchases"), "a": load_table(spark, folder, "db_accounts")},
                    {"p": ["account_id"], "a": ["ACCOUNT_ID"]},
                    [("p", "order_ref", "order_ref"), ("p", "item", "item"), ("p", "account_id", "account_id"),
                     ("a", "NAME", "name"), ("a", "SEGMENT", "segment")], required=["p"])


JOIN_REQUIRED_SQL = """
SELECT p.order_ref, p.item, p.account_id, a.NAME AS name, a.SEGMENT AS segment
FROM purchases p LEFT JOIN db_accounts a ON p.account_id = a.ACCOUNT_ID
"""


def join_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts, purchase counts and attribute counts joined on any account id seen."""
    from sluice.operators.joins import KEY
    from sluice.operators.joins import join_full_outer as full

    a = load_table(spark, folder, "db_accounts").select("ACCOUNT_ID")
    b = (load_table(spark, folder, "purchases").where(F.col("account_id").isNotNull())
         .groupBy("account_id").agg(F.count(F.lit(1)).alias("n_purchases")))
    c = (load_table(spark, folder, "attribute_rows").where(F.col("account_id").isNotNull())
         .groupBy("account_id").agg(F.count(F.lit(1)).alias("n_attrs")))
    return full({"a": a, "b": b, "c": c}, {"a": ["ACCOUNT_ID"], "b": ["account_id"], "c": ["account_id"]},
                [(KEY, "0", "account_id"), ("a", "ACCOUNT_ID", "a_id"), ("b", "account_id", "b_id"),
                 ("c", "account_id", "c_id"), ("b", "n_purchases", "n_purchases"), ("c", "n_attrs", "n_attrs")])


JOIN_FULL_OUTER_SQL = """
WITH b AS (SELECT account_id, count(*) AS n_purchases FROM purchases WHERE account_id IS NOT NULL GROUP BY 1),
     c AS (SELECT account_id, count(*) AS n_attrs FROM attribute_rows WHERE account_id IS NOT NULL GROUP BY 1),
     k AS (SELECT ACCOUNT_ID AS account_id FROM db_accounts UNION SELECT account_id FROM b UNION SELECT account_id FROM c)
SELECT k.account_id, a.ACCOUNT_ID AS a_id, b.account_id AS b_id, c.account_id AS c_id, b.n_purchases, c.n_attrs
FROM k LEFT JOIN db_accounts a ON a.ACCOUNT_ID = k.account_id LEFT JOIN b ON b.account_id = k.account_id
LEFT JOIN c ON c.account_id = k.account_id
"""

PURCHASE_CUBE_GROUPS = {"by_store": ["store"], "by_store_currency": ["store", "currency"]}
PURCHASE_CUBE_MEASURES = {"units": "COUNTER", "last_price": "GAUGE"}


def purchase_facts(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.operators.cube import cube_facts

    p = load_table(spark, folder, "purchases")
    return cube_facts(p, F.floor(F.col("ts") / 1000), ["store", "currency"],
                      {"units": F.col("quantity"), "last_price": F.col("price")}, order_time=F.col("ts"))


def cube_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase cube by store and by store and currency, per minute and per day."""
    from sluice.operators.cube import cube_rollup as rollup

    return rollup(purchase_facts(spark, folder), PURCHASE_CUBE_GROUPS, [60, 86400], PURCHASE_CUBE_MEASURES)


CUBE_ROLLUP_SQL = """
WITH f AS (SELECT CAST(floor(ts / 1000) AS BIGINT) AS t, ts, store, currency, quantity,
                  CASE WHEN price IS NULL THEN NULL WHEN isnan(price) THEN 0 ELSE CAST(trunc(price) AS BIGINT) END AS lp
           FROM purchases),
     r AS (SELECT * FROM (VALUES (60), (86400)) v(res)),
     g AS (SELECT 'by_store' AS aggregation, res, (t // res) * res AS bucket, store, CAST(NULL AS VARCHAR) AS currency,
                  quantity, lp, ts FROM f, r
           UNION ALL
           SELECT 'by_store_currency', res, (t // res) * res, store, currency, quantity, lp, ts FROM f, r)
SELECT aggregation, CAST(res AS INTEGER) AS resolution, CAST(bucket AS BIGINT) AS bucket, store, currency,
       CAST(sum(quantity) AS BIGINT) AS units,
       arg_max(lp, struct_pack(a := ts, b := lp)) FILTER (WHERE lp IS NOT NULL) AS last_price
FROM g GROUP BY ALL
"""


def cube_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily EUR units per store for 2025-06-05 to 2025-06-11, read from the purchase cube."""
    from sluice.operators.cube import cube_query as query

    cube = cube_rollup(spark, folder)
    start, end = 1749081600, 1749686400  # 2025-06-05T00:00Z and 2025-06-12T00:00Z
    out = query(cube, "by_store_currency", 86400, start, end, {"units": "MAX"}, group_by=["store"],
                dimension_values={"currency": "EUR"})
    return out.select("store", "bucket", "units")


CUBE_QUERY_SQL = """
SELECT store, CAST((ts // 1000 // 86400) * 86400 AS BIGINT) AS bucket, CAST(sum(quantity) AS BIGINT) AS units
FROM purchases WHERE currency = 'EUR' AND ts >= 1749081600000 AND ts < 1749686400000
GROUP BY 1, 2
"""


def window_sliding(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue per currency in one-hour windows sliding every 15 minutes."""
    from sluice.streaming.windows import sliding_window_totals

    return sliding_window_totals(load_table(spark, folder, "purchases"))


WINDOW_SLIDING_SQL = """
WITH r AS (SELECT currency, CASE WHEN price IS NOT NULL AND quantity IS NOT NULL AND NOT isnan(price)
                                 THEN price * quantity END AS rev, ts // 900000 AS k FROM purchases),
     w AS (SELECT (k - i) * 900000 AS ws, currency, rev FROM r, range(0, 4) t(i))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end, currency,
       count(*) AS n_rows, coalesce(sum(rev), 0.0) AS revenue
FROM w GROUP BY ALL
"""


def format_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase row as one pipe-delimited line ending in CRLF."""
    from sluice.functions.delimited import format_csv as fmt

    return fmt(load_table(spark, folder, "purchases"), "DELIMITED", "|", columns=PURCHASE_COLUMNS)


def format_event(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases as event-log entries: user and store headers, a PSV body."""
    from sluice.functions.events import format_event as fmt

    return fmt(load_table(spark, folder, "purchases"), ["user", "store"], ["item", "price", "quantity"], "PSV")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases rebuilt under a fixed schema; rows with a NULL user are rejected."""
    from pyspark.sql import types as T

    from sluice.operators.reshape import conform_schema as conform

    target = T.StructType([T.StructField("order_ref", T.StringType(), False),
                           T.StructField("user", T.StringType(), False),
                           T.StructField("item", T.StringType(), False),
                           T.StructField("price", T.DoubleType(), True),
                           T.StructField("ts", T.LongType(), False)])
    ok, _rejects = conform(load_table(spark, folder, "purchases"), target)
    return ok


CONFORM_SCHEMA_SQL = "SELECT order_ref, user, item, price, ts FROM purchases WHERE user IS NOT NULL"
