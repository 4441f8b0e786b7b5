"""Jobs over the account table: validation, reshaping, lookups, field
protection, profiles and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import protect
from sluice.operators import aggregate as agg
from sluice.operators import features, joins, quality, reshape
from sluice.plans.sales import lookup
from sluice.session import load_table, scratch_path

# Made-up demonstration key (bytes 00..0f); real jobs read keys from a secret store.
DEMO_KEY = bytes(range(16))


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "db_accounts")


# ----------------------------------------------------------------- validation
def account_rules():
    """The account validator's ordered rules: (predicate, code, message)."""
    return [
        (~quality.is_blank(F.col("NAME")), 1, "NAME is blank"),
        (quality.is_email(F.col("EMAIL")), 2, "EMAIL is not an address"),
        (quality.in_range(F.col("CREDIT_LIMIT"), 0, 50000), 3, "CREDIT_LIMIT outside [0, 50000]"),
        (quality.is_date_mdy(F.col("BIRTH_DATE_TEXT")), 4, "BIRTH_DATE_TEXT is not a M/d/yyyy date"),
    ]


def validate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: the first failing rule's code (NULL when valid) and is_valid."""
    marked = accounts(spark, folder).withColumn("_error", quality.first_failure(account_rules(), "validate_accounts"))
    marked = marked.observe("validate_accounts", F.count(F.lit(1)).alias("rows_in"),
                            F.count_if(F.col("_error").isNotNull()).alias("rows_invalid"))
    return marked.select("ACCOUNT_ID", F.col("_error.code").alias("error_code"),
                         F.col("_error").isNull().alias("is_valid"))


def validated_accounts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(valid accounts unchanged, rejects with code, message and stage)``."""
    return quality.validate(accounts(spark, folder), account_rules(), "validate_accounts")


_EMAIL_RE = r"[A-Za-z0-9._%+-]+@([A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?\.)+[A-Za-z]{2,}"

VALIDATE_ACCOUNTS_SQL = f"""
SELECT ACCOUNT_ID, code AS error_code, code IS NULL AS is_valid FROM (
  SELECT ACCOUNT_ID, CASE
    WHEN NAME IS NULL OR regexp_full_match(NAME, '[ \\t\\n\\r]*') THEN 1
    WHEN EMAIL IS NULL OR NOT regexp_full_match(EMAIL, '{_EMAIL_RE}') THEN 2
    WHEN CREDIT_LIMIT IS NULL OR isnan(CREDIT_LIMIT) OR CREDIT_LIMIT < 0 OR CREDIT_LIMIT > 50000 THEN 3
    WHEN BIRTH_DATE_TEXT IS NULL OR NOT regexp_full_match(BIRTH_DATE_TEXT, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         OR try_strptime(BIRTH_DATE_TEXT, '%m/%d/%Y') IS NULL THEN 4
  END AS code FROM db_accounts)
"""


def validate_text(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder)
    return a.select("ACCOUNT_ID", quality.is_blank(F.col("NAME")).alias("name_blank"),
                    quality.matches_regex(F.col("USER_NAME"), "[a-z]+[0-9]{4}").alias("user_matches"),
                    quality.max_length(F.col("NOTES"), 500).alias("notes_max"),
                    quality.min_length(F.col("NOTES"), 10).alias("notes_min"))


VALIDATE_TEXT_SQL = """
SELECT ACCOUNT_ID, NAME IS NULL OR regexp_full_match(NAME, '[ \\t\\n\\r]*') AS name_blank,
       coalesce(regexp_full_match(USER_NAME, '[a-z]+[0-9]{4}'), false) AS user_matches,
       coalesce(length(NOTES) <= 500, false) AS notes_max, coalesce(length(NOTES) >= 10, false) AS notes_min
FROM db_accounts
"""


def validate_range(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder)
    return a.select("ACCOUNT_ID", quality.in_range(F.col("CREDIT_LIMIT"), 0, 20000).alias("limit_in_range"),
                    quality.min_value(F.col("LOGIN_COUNT"), 2).alias("logins_min"),
                    quality.max_value(F.col("BALANCE"), F.lit(10000).cast("decimal(18,2)")).alias("balance_max"))


VALIDATE_RANGE_SQL = """
SELECT ACCOUNT_ID, coalesce(CREDIT_LIMIT BETWEEN 0 AND 20000 AND NOT isnan(CREDIT_LIMIT), false) AS limit_in_range,
       coalesce(LOGIN_COUNT >= 2, false) AS logins_min, coalesce(BALANCE <= 10000.00, false) AS balance_max
FROM db_accounts
"""


def validate_parsable(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder)
    card = F.col("CARD_NUMBER")
    return a.select("ACCOUNT_ID", quality.is_long(card).alias("card_is_long"), quality.is_int(card).alias("card_is_int"),
                    quality.is_short(card).alias("card_is_short"),
                    quality.is_date_mdy(F.col("BIRTH_DATE_TEXT")).alias("birth_is_date"))


def validate_card_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return accounts(spark, folder).select("ACCOUNT_ID", quality.is_credit_card(F.col("CARD_NUMBER")).alias("card_valid"))


def validate_addresses(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder)
    ip = F.col("LAST_IP")
    return a.select("ACCOUNT_ID", quality.is_email(F.col("EMAIL")).alias("email_ok"),
                    quality.is_url(F.col("HOME_URL")).alias("url_ok"), quality.is_ipv4(ip).alias("ipv4_ok"),
                    quality.is_ipv6(ip).alias("ipv6_ok"), quality.is_ip(ip).alias("ip_ok"))


def validate_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Kind of the e-mail's top-level domain, from the 'tld' lookup."""
    a = accounts(spark, folder).select("ACCOUNT_ID", quality.email_tld(F.col("EMAIL")).alias("tld"))
    return quality.classify_tlds(a, "tld", lookup(spark, folder, "tld"))


VALIDATE_DOMAINS_SQL = """
WITH a AS (SELECT ACCOUNT_ID, CASE WHEN EMAIL LIKE '%@%' AND split_part(EMAIL, '@', -1) LIKE '%.%'
                  THEN lower(split_part(split_part(EMAIL, '@', -1), '.', -1)) END AS tld FROM db_accounts),
     k AS (SELECT lower(code) AS tld, max(label) AS kind FROM lookup_codes WHERE lookup_name = 'tld' GROUP BY 1)
SELECT a.ACCOUNT_ID, a.tld, k.tld IS NOT NULL AS tld_known, coalesce(k.kind = 'country', false) AS is_country,
       coalesce(k.kind = 'generic', false) AS is_generic,
       coalesce(k.kind = 'infrastructure', false) AS is_infrastructure, coalesce(k.kind = 'local', false) AS is_local
FROM a LEFT JOIN k ON a.tld = k.tld
"""


# ------------------------------------------------------------------ reshaping
def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.project(accounts(spark, folder), keep=["ACCOUNT_ID", "NAME", "EMAIL", "COUNTRY_CODE"],
                           rename={"ACCOUNT_ID": "id", "EMAIL": "NAME", "NAME": "full_name"})


PROJECT_COLUMNS_SQL = 'SELECT ACCOUNT_ID AS id, NAME AS full_name, EMAIL AS "NAME", COUNTRY_CODE FROM db_accounts'


def convert_types(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder).select("ACCOUNT_ID", "LOGIN_COUNT", "CREDIT_LIMIT", "IS_ACTIVE")
    return reshape.convert_types(a, {"LOGIN_COUNT": "long", "CREDIT_LIMIT": "string", "IS_ACTIVE": "string",
                                     "ACCOUNT_ID": "string"})


def convert_binary(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder).select("ACCOUNT_ID", F.col("ACCOUNT_ID").alias("_id"), "LOGIN_COUNT", "CREDIT_LIMIT",
                                       "NAME", "IS_ACTIVE")
    return reshape.convert_binary(a, {"LOGIN_COUNT": ("login_bytes", "to_bytes"),
                                      "CREDIT_LIMIT": ("limit_bytes", "to_bytes"), "_id": ("id_bytes", "to_bytes"),
                                      "NAME": ("name_bytes", "to_bytes"), "IS_ACTIVE": ("active_bytes", "to_bytes")}) \
        .select("ACCOUNT_ID", "login_bytes", "limit_bytes", "id_bytes", "name_bytes", "active_bytes")


def normalize_column_case(spark: SparkSession, folder: str) -> DataFrame:
    out = reshape.normalize_column_case(accounts(spark, folder), "lower")
    return out.select("account_id", "user_name", "email", "balance", "updated_at")


NORMALIZE_COLUMN_CASE_SQL = """SELECT ACCOUNT_ID AS account_id, USER_NAME AS user_name, EMAIL AS email,
BALANCE AS balance, UPDATED_AT AS updated_at FROM db_accounts"""


def unpivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.unpivot_attributes(accounts(spark, folder), {"ACCOUNT_ID": "account_id"},
                                      {"EMAIL": "email", "HOME_URL": "url", "LAST_IP": "ip",
                                       "CREDIT_LIMIT": "credit_limit"})


def map_values(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder).select("ACCOUNT_ID", "COUNTRY_CODE", "SEGMENT")
    a = joins.map_values(a, "COUNTRY_CODE", lookup(spark, folder, "country"), "country_name", "UNKNOWN")
    return joins.map_values(a, "SEGMENT", lookup(spark, folder, "segment"), "segment_name", "OTHER")


MAP_VALUES_SQL = """
WITH c AS (SELECT code, max(label) AS label FROM lookup_codes WHERE lookup_name = 'country' GROUP BY 1),
     s AS (SELECT code, max(label) AS label FROM lookup_codes WHERE lookup_name = 'segment' GROUP BY 1)
SELECT a.ACCOUNT_ID,
  CASE WHEN a.COUNTRY_CODE IS NULL OR a.COUNTRY_CODE = '' OR c.label IS NULL OR c.label = '' THEN 'UNKNOWN' ELSE c.label END AS country_name,
  CASE WHEN a.SEGMENT IS NULL OR a.SEGMENT = '' OR s.label IS NULL OR s.label = '' THEN 'OTHER' ELSE s.label END AS segment_name
FROM db_accounts a LEFT JOIN c ON a.COUNTRY_CODE = c.code LEFT JOIN s ON a.SEGMENT = s.code
"""


def lookup_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Point lookup of the country label and a multi-key map of country and segment labels."""
    a = accounts(spark, folder).select("ACCOUNT_ID", "COUNTRY_CODE", "SEGMENT")
    a = joins.lookup_value(a, F.col("COUNTRY_CODE"), lookup(spark, folder, "country"), "country_label")
    codes = load_table(spark, folder, "lookup_codes").where(F.col("lookup_name").isin("country", "segment"))
    a = joins.lookup_map(a, [F.col("COUNTRY_CODE"), F.col("SEGMENT")], codes.select("code", "label"), "labels")
    return a.select("ACCOUNT_ID", "country_label", "labels")


# ------------------------------------------------------------------ protection
def hash_columns(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder).select("ACCOUNT_ID", "EMAIL", "CARD_NUMBER")
    return protect.hash_columns(a, ["EMAIL", "CARD_NUMBER"], "SHA256")


HASH_COLUMNS_SQL = "SELECT ACCOUNT_ID, sha256(EMAIL) AS EMAIL, sha256(CARD_NUMBER) AS CARD_NUMBER FROM db_accounts"


def recode_columns(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder).select("ACCOUNT_ID", "NOTES", "NAME", "AVATAR")
    return protect.recode_columns(a, {"NOTES": "BASE64", "NAME": "BASE32", "AVATAR": "HEX"}, keep=["ACCOUNT_ID"])


def encrypt_columns(spark: SparkSession, folder: str) -> DataFrame:
    key = protect.key_literal(DEMO_KEY)
    return accounts(spark, folder).select(
        "ACCOUNT_ID", protect.encrypt(F.col("CARD_NUMBER"), "string", key).alias("card_enc"),
        protect.encrypt(F.col("CREDIT_LIMIT"), "double", key).alias("limit_enc"))


def compress_columns(spark: SparkSession, folder: str) -> DataFrame:
    a = accounts(spark, folder)
    return a.select("ACCOUNT_ID", protect.compress(F.col("NOTES"), "GZIP", "string").alias("notes_gz"),
                    protect.compress(F.col("AVATAR"), "ZIP").alias("avatar_zip"),
                    protect.compress(F.col("NAME"), "SNAPPY", "string").alias("name_snappy"))


def format_json(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.functions.json import to_json_record

    return accounts(spark, folder).select(
        "ACCOUNT_ID", to_json_record(["ACCOUNT_ID", "NAME", "EMAIL", "CREDIT_LIMIT", "IS_ACTIVE"]).alias("json"))


def pii_extract(spark: SparkSession, folder: str, key: bytes = DEMO_KEY) -> DataFrame:
    """Shareable account extract: normalised e-mail digest, encrypted card,
    Base64 notes and a cleaned country code, nothing else."""
    k = protect.key_literal(key)
    return accounts(spark, folder).select(
        "ACCOUNT_ID", protect.digest(F.lower(F.trim(F.col("EMAIL"))), "SHA256").alias("email_sha256"),
        protect.encrypt(F.col("CARD_NUMBER"), "string", k).alias("card_enc"),
        protect.encode(F.col("NOTES"), "BASE64", "string").alias("notes_b64"),
        F.upper(F.trim(F.col("COUNTRY_CODE"))).alias("country_code"))


def protect_account_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Write the PII-safe extract as a snapshot and return the published snapshot."""
    from sluice.sinks.files import write_snapshot
    from sluice.sources.files import read_latest_snapshot
    from sluice.session import scratch_path

    base = scratch_path(spark, "pii_extract")
    write_snapshot(pii_extract(spark, folder), base, run_time_ms=1751241600000)
    return read_latest_snapshot(spark, base).drop("snapshot_time")


# -------------------------------------------------------------- text and words
def tokenize_text(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.operators.features import tokenize

    return accounts(spark, folder).select("ACCOUNT_ID", tokenize(F.col("NOTES"), " ").alias("tokens"))


def transform_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over account notes, as a user function over the whole dataset."""
    from sluice.operators.custom import transform_dataset as run, word_count

    return run(accounts(spark, folder).select("NOTES"), lambda df: word_count(df, "NOTES"))


TRANSFORM_DATASET_SQL = """
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(NOTES, '[ \\t\\n\\r\\f\\x0B]+')) AS word FROM db_accounts WHERE NOTES IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    from sluice.operators.features import sparse_features

    a = accounts(spark, folder)
    return sparse_features(a, ["CREDIT_LIMIT", "LOGIN_COUNT", "BALANCE"], "IS_ACTIVE", ["ACCOUNT_ID"])


# --------------------------------------------------------------------- pivots
def pivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    rows = load_table(spark, folder, "attribute_rows")
    return agg.pivot_attributes(rows, "account_id", "attr_name", "attr_value",
                                ["first_name", "last_name", "city", "tier"], ["seq"], {"tier": "loyalty_tier"})


PIVOT_ATTRIBUTES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY account_id, attr_name ORDER BY seq DESC) AS rn
           FROM attribute_rows WHERE account_id IS NOT NULL)
SELECT account_id,
  max(attr_value) FILTER (WHERE attr_name = 'first_name' AND rn = 1) AS first_name,
  max(attr_value) FILTER (WHERE attr_name = 'last_name' AND rn = 1) AS last_name,
  max(attr_value) FILTER (WHERE attr_name = 'city' AND rn = 1) AS city,
  max(attr_value) FILTER (WHERE attr_name = 'tier' AND rn = 1) AS loyalty_tier
FROM r GROUP BY account_id
"""


def account_profile_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every account with the latest city, tier and language from the attribute feed."""
    rows = load_table(spark, folder, "attribute_rows")
    profile = agg.pivot_attributes(rows, "account_id", "attr_name", "attr_value", ["city", "tier", "language"],
                                   ["seq"])
    profile = profile.withColumnRenamed("account_id", "_profile_id")
    a = accounts(spark, folder).select("ACCOUNT_ID", "NAME")
    return a.join(profile, F.col("ACCOUNT_ID") == F.col("_profile_id"), "left").select(
        "ACCOUNT_ID", "NAME", "city", "tier", "language")


ACCOUNT_PROFILE_WIDE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY account_id, attr_name ORDER BY seq DESC) AS rn
           FROM attribute_rows WHERE account_id IS NOT NULL),
     p AS (SELECT account_id,
             max(attr_value) FILTER (WHERE attr_name = 'city' AND rn = 1) AS city,
             max(attr_value) FILTER (WHERE attr_name = 'tier' AND rn = 1) AS tier,
             max(attr_value) FILTER (WHERE attr_name = 'language' AND rn = 1) AS language
           FROM r GROUP BY account_id)
SELECT a.ACCOUNT_ID, a.NAME, p.city, p.tier, p.language FROM db_accounts a LEFT JOIN p ON a.ACCOUNT_ID = p.account_id
"""


def account_360_snapshot(spark: SparkSession, folder: str, run_time_ms: int = 1751241600000, base: str | None = None) -> DataFrame:
    """Segment, purchases and activity of every account in one row, published as the newest snapshot.

    Purchases and cells are reduced to one row an account before the join.
    Cells of an account may lie under several salted row keys.
    """
    from sluice.sinks.files import write_snapshot
    from sluice.sinks.keyed import cells_to_rows
    from sluice.sources.files import read_latest_snapshot

    labels = load_table(spark, folder, "lookup_codes").where("lookup_name = 'segment'").select(
        F.col("code").alias("SEGMENT"), F.when(F.col("label") != "", F.col("label")).alias("segment_label"))
    bought = (load_table(spark, folder, "purchases").where("account_id is not null").groupBy(F.col("account_id").alias("ACCOUNT_ID"))
              .agg(F.count_distinct("order_ref").alias("n_orders"), F.timestamp_millis(F.max("ts")).alias("last_purchase")))
    account = F.regexp_extract("row_key", r"(?s)\A.*\|(0|-?[1-9][0-9]*)\z", 1)
    cells = load_table(spark, folder, "store_cells").where("family = 'm'").withColumn("row_key", account).where("row_key != ''")
    active, _wrong = cells_to_rows(cells, "m", {"clicks": "bigint", "spend": "double"}, "cell_value", "cell_ts")
    wide = (load_table(spark, folder, "db_accounts").select("ACCOUNT_ID", "SEGMENT").join(labels, "SEGMENT", "left").join(bought, "ACCOUNT_ID", "left")
            .join(active.select(F.col("row_key").try_cast("bigint").alias("ACCOUNT_ID"), "clicks", "spend"), "ACCOUNT_ID", "left"))
    target = base or scratch_path(spark, "account_360")
    write_snapshot(wide.select("ACCOUNT_ID", F.col("segment_label").alias("segment"), F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
                               "last_purchase", "clicks", "spend"), target, run_time_ms)
    return read_latest_snapshot(spark, target).drop("snapshot_time")


PARTNER_KEY, PARTNER_VECTOR = bytes(range(16)), bytes(range(16, 32))


def pseudonymous_purchase_totals(spark: SparkSession, folder: str, key: bytes = PARTNER_KEY, vector: bytes = PARTNER_VECTOR) -> DataFrame:
    """Purchase lines and quantity by account, the account id encrypted so that equal ids stay equal.

    The default key and vector are for trying the job out; give your own.
    """
    totals = (load_table(spark, folder, "purchases").where("account_id is not null").groupBy(F.col("account_id").alias("ACCOUNT_ID"))
              .agg(F.count("*").alias("n_lines"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity")))
    known = load_table(spark, folder, "db_accounts").select("ACCOUNT_ID", F.col("COUNTRY_CODE").alias("country_code"))
    return totals.join(known, "ACCOUNT_ID").select(
        protect.encrypt_with_vector(F.col("ACCOUNT_ID"), "bigint", key, vector).alias("account_enc"), "country_code", "n_lines", "quantity")


def feature_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Features of order lines for predicting the discount, with their categories and the values outside them."""
    lines = load_table(spark, folder, "lineitem")
    chosen = features.feature_columns(lines, "l_discount", include=["l_quantity", "l_extendedprice", "l_tax", "l_linenumber"])
    return features.category_counts(lines, chosen, {"l_quantity": 51, "l_linenumber": 7})


FEATURE_CATEGORY_COUNTS_SQL = """
WITH f(feature, position, n_categories) AS (VALUES ('l_quantity', 0, 51), ('l_extendedprice', 1, NULL), ('l_tax', 2, NULL), ('l_linenumber', 3, 7)),
v AS (SELECT unnest(['l_quantity', 'l_extendedprice', 'l_tax', 'l_linenumber']) AS feature,
             unnest([l_quantity::DOUBLE, l_extendedprice::DOUBLE, l_tax::DOUBLE, l_linenumber::DOUBLE]) AS x FROM lineitem)
SELECT feature, position, n_categories, count(x) AS n_values,
       CASE WHEN n_categories IS NOT NULL THEN count(x) FILTER (NOT (x >= 0 AND x < n_categories AND x = floor(x))) END AS n_outside
FROM f LEFT JOIN v USING (feature) GROUP BY feature, position, n_categories
"""
