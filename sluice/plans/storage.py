"""Publishing jobs: time partitions in Parquet, Avro and ORC, snapshots,
retention, delimited text, keyed and key-value tables, wide-column cells,
document stores and search indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import load_table, scratch_path
from sluice.sinks import documents, files, keyed
from sluice.sources import files as sources

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
RUN_2025_06_30 = 1751241600000  # 2025-06-30T00:00Z


def write_partition_parquet(spark: SparkSession, folder: str, run_time_ms: int = RUN_2025_06_30,
                            table_base: str | None = None) -> DataFrame:
    """All purchases into the partition labelled run - 1h (snappy); written twice to show a rerun
    replaces its own partition only."""
    base = table_base or scratch_path(spark, "purchases_hourly")
    p = load_table(spark, folder, "purchases")
    for _ in range(2):
        files.write_time_partition(p, base, run_time_ms, offset_ms=HOUR_MS, fmt="parquet", codec="snappy")
    return sources.read_partitions(spark, base)


def write_partition_orc(spark: SparkSession, folder: str, run_time_ms: int = RUN_2025_06_30,
                        table_base: str | None = None) -> DataFrame:
    """All accounts into the run's partition as ORC (zlib, row index every 10,000 rows)."""
    base = table_base or scratch_path(spark, "accounts_orc")
    options = {"orc.compress": "ZLIB", "orc.row.index.stride": "10000", "orc.create.index": "true",
               "orc.stripe.size": str(64 * 1024 * 1024)}
    files.write_time_partition(load_table(spark, folder, "db_accounts"), base, run_time_ms, fmt="orc",
                               codec="zlib", options=options)
    back = sources.read_partitions(spark, base, fmt="orc")
    return back.select("ACCOUNT_ID", "NAME", "BALANCE", "SIGNUP_DATE", "AVATAR", "partition_time")


def write_snapshot(spark: SparkSession, folder: str, base_path: str | None = None) -> DataFrame:
    """Two runs: 2025-06-20 writes every account, then 2025-06-10 writes segment R only.
    Readers of the latest snapshot keep seeing the newer run."""
    base = base_path or scratch_path(spark, "accounts_snapshots")
    accounts = load_table(spark, folder, "db_accounts").select("ACCOUNT_ID", "SEGMENT")
    files.write_snapshot(accounts, base, 1750377600000)
    files.write_snapshot(accounts.where(F.col("SEGMENT") == "R"), base, 1749513600000)
    return sources.read_latest_snapshot(spark, base).select("ACCOUNT_ID", "SEGMENT", "snapshot_time")


WRITE_SNAPSHOT_SQL = """SELECT ACCOUNT_ID, SEGMENT, TIMESTAMP '2025-06-20 00:00:00' AS snapshot_time FROM db_accounts"""


def apply_retention(spark: SparkSession, folder: str, run_time_ms: int = RUN_2025_06_30,
                    max_age_days: int = 7, table_base: str | None = None) -> DataFrame:
    """Purchases written as daily partitions, then partitions older than run - 7 days expired.

    Returns the live partition list with row counts.
    """
    base = table_base or scratch_path(spark, "purchases_daily")
    files.write_time_partitions_by(load_table(spark, folder, "purchases"), base, "ts", DAY_MS)
    written = [f"{base}/{files.PARTITION_COL}={t}" for t in files.partition_times(spark, base)]
    files.apply_retention(spark, base, run_time_ms, max_age_days * DAY_MS, written_this_run=written)
    live = sources.read_partitions(spark, base)
    return (live.groupBy(F.to_date(F.col("partition_time")).alias("partition_date"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


APPLY_RETENTION_SQL = """
SELECT CAST(make_timestamp((ts // 86400000) * 86400000 * 1000) AS DATE) AS partition_date, count(*) AS n_rows
FROM purchases WHERE ts >= 1750636800000 GROUP BY 1
"""


def write_delimited(spark: SparkSession, folder: str, run_suffix: str = "20250630T0000Z",
                    base_path: str | None = None) -> DataFrame:
    """Purchases as unquoted comma-separated lines in a folder suffixed with the run time."""
    base = base_path or scratch_path(spark, "purchases_text")
    path = files.write_delimited(load_table(spark, folder, "purchases"), base, run_suffix, ",", "\\0")
    return spark.read.text(path).select(F.col("value").alias("line"))


def upsert_key_value(spark: SparkSession, folder: str, table_base: str | None = None) -> DataFrame:
    """Login to e-mail as a byte key-value table; the put with the greater account id wins."""
    kv, _rejects = keyed.key_value_rows(load_table(spark, folder, "db_accounts"), "USER_NAME", "EMAIL",
                                        ["ACCOUNT_ID"])
    base = table_base or scratch_path(spark, "login_email_kv")
    return documents.write_keyed_documents(kv, base, "key")


ACCOUNT_CELLS = {"NAME": "string", "EMAIL": "string", "LOGIN_COUNT": "int", "CREDIT_LIMIT": "double",
                 "IS_ACTIVE": "boolean"}


def rows_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    return keyed.rows_to_cells(load_table(spark, folder, "db_accounts"), "ACCOUNT_ID", "a", ACCOUNT_CELLS)


PROFILE_CELLS = {"name": "string", "tier": "string", "score": "double", "visits": "int", "last_login": "bigint",
                 "vip": "boolean"}


def cells_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows from the 'p' family of the cell dump, newest cell per qualifier."""
    rows, _bad = keyed.cells_to_rows(load_table(spark, folder, "store_cells"), "p", PROFILE_CELLS,
                                     value_col="cell_value", version_col="cell_ts")
    return rows


def write_documents(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Accounts as JSON documents keyed by id; rewriting an id replaces its document."""
    docs = documents.documents(load_table(spark, folder, "db_accounts"), "ACCOUNT_ID",
                               ["USER_NAME", "EMAIL", "COUNTRY_CODE", "CREDIT_LIMIT"])
    target = store_path or scratch_path(spark, "account_docs")
    return documents.write_keyed_documents(docs, target, "id", fmt="json")


def write_search_index(spark: SparkSession, folder: str, index_path: str | None = None) -> DataFrame:
    """Purchase lines indexed by order_ref with renamed fields; the greatest (ts, item, price, user) wins."""
    p = load_table(spark, folder, "purchases")
    docs, _dropped = documents.search_documents(p, "order_ref", {"item": "sku", "price": "unit_price"},
                                                ["user", "quantity"], ["ts", "item", "price", "user"])
    target = index_path or scratch_path(spark, "order_index")
    return documents.write_keyed_documents(docs, target, "id")


WRITE_SEARCH_INDEX_SQL = """
SELECT order_ref AS id, item AS sku, price AS unit_price, user, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY ts DESC, item DESC, price DESC NULLS LAST,
      user DESC NULLS LAST, quantity DESC NULLS LAST) AS rn FROM purchases) WHERE rn = 1
"""
