"""Loading raw CSV transaction lines into typed transactions.

Landing files arrive as text. Each field is trimmed, the null tokens '',
'NULL' and 'null' become NULL, and then each value is parsed strictly. A line
that misses a required value, fails a parse or exceeds a declared length goes
to the quarantine with its file name, line number and the first reason found;
the other lines become typed transaction rows, each distinct line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions.sequence import materialise
from fraudlens.sources.tables import TRANSACTIONS, TXN_LANDING

NULL_TOKENS = ["", "NULL", "null"]
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
REQUIRED = ["transaction_id", "account_id", "transaction_timestamp", "amount", "transaction_type"]
# Plain decimal text: optional '-', digits, optionally a point with at most n decimals.
DECIMALS = {"amount": (2, "decimal(12,2)"), "latitude": (6, "decimal(10,6)"),
            "longitude": (6, "decimal(10,6)")}
TEXT_LIMITS = {"transaction_id": 36, "account_id": 36, "merchant_id": 36, "reference_id": 36,
               "description": 100, "location_city": 50, "location_country": 50,
               "ip_address": 50, "transaction_type": 30, "currency": 10, "channel": 20,
               "device_type": 20, "status": 20}
FIELDS = [f.name for f in TRANSACTIONS.fields]


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landing CSV files as text lines with file name and line number.

    One header line, optional double quotes with doubled quotes inside; every
    field stays text so that malformed values reach the checks below.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", False).schema(", ".join(f"{c} STRING" for c in FIELDS))
           .csv(path))
    # A big file is read in parts by many tasks. Its rows are stored with their part and order, as
    # another read could cut the file elsewhere; then each part is moved past those before it.
    rows = materialise(raw.select(F.input_file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("_part"),
                      F.monotonically_increasing_id().alias("_order"), *FIELDS))
    parts = rows.groupBy("file_name", "_part").agg(F.min("_order").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("file_name", "_part", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"))
    # Line 1 is the header, so data lines start at 2 within each file.
    return (rows.join(starts, ["file_name", "_part"])
            .select("file_name", (F.col("_order") - F.col("_first") + F.col("_before") + 2).alias("line_number"), *FIELDS))


def _clean(c: str) -> Column:
    v = F.trim(F.col(c))
    return F.when(v.isin(*NULL_TOKENS), None).otherwise(v)


def parse_landing(lines: DataFrame) -> DataFrame:
    """Typed values, per-field problems and the first reason (NULL for good lines)."""
    cleaned = lines.select("file_name", "line_number", *[_clean(c).alias(c) for c in FIELDS])
    ts_text = F.col("transaction_timestamp")
    # Read without a zone: a session's time changes must not move or refuse a time.
    ts = F.when(ts_text.rlike(TIMESTAMP_PATTERN), ts_text.try_cast("timestamp_ntz"))
    typed = {"transaction_timestamp": ts}
    for c, (places, dtype) in DECIMALS.items():
        pattern = rf"^-?[0-9]+(\.[0-9]{{0,{places}}})?$"
        typed[c] = F.when(F.col(c).rlike(pattern), F.col(c).try_cast(dtype))
    reasons = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED]
    reasons += [F.when(F.col(c).isNotNull() & typed[c].isNull(), F.lit(f"invalid {c}"))
                for c in ["transaction_timestamp", *DECIMALS]]
    reasons += [F.when(F.length(F.col(c)) > n, F.lit(f"too long {c}"))
                for c, n in TEXT_LIMITS.items()]
    return cleaned.select(
        "file_name", "line_number",
        *[typed.get(c, F.col(c)).cast(TRANSACTIONS[c].dataType).alias(c) for c in FIELDS],
        F.coalesce(*reasons).alias("reason"))


def good_transactions(parsed: DataFrame) -> DataFrame:
    """Typed rows of good lines; lines whose typed values are all equal count once."""
    return parsed.where(F.col("reason").isNull()).select(*FIELDS).dropDuplicates(FIELDS)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines with the first reason found."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "reason")


def load_landing_transactions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed transactions, quarantine) of landing lines in the txn_landing layout."""
    parsed = parse_landing(lines.select(*[F.col(f.name) for f in TXN_LANDING.fields]))
    return good_transactions(parsed), quarantine(parsed)


LOADED, REPEATED, CONFLICTING, BAD = "loaded", "repeated", "conflicting", "bad"


def judge_lines(lines: DataFrame, held: DataFrame) -> DataFrame:
    """Every landing line with its typed values, ``outcome`` and, unless it is good, ``reason``.

    Lines are taken in order of file and number. A good line is ``loaded`` when its transaction is
    neither in ``held`` nor on an earlier good line; otherwise it is ``repeated`` when all its
    values equal those already known for the transaction, and ``conflicting`` when not.
    """
    parsed = parse_landing(lines.select(*[F.col(f.name) for f in TXN_LANDING.fields]))
    parsed = parsed.withColumn("_values", F.struct(*FIELDS)).withColumn("_place", F.struct("file_name", "line_number"))
    good = F.col("reason").isNull()
    first = parsed.where(good).groupBy("transaction_id").agg(
        F.min("_place").alias("_first"), F.min_by("_values", "_place").alias("_first_values"))
    known = (held.select(*FIELDS).join(first.select("transaction_id"), "transaction_id", "left_semi")
             .dropDuplicates(["transaction_id"]).select("transaction_id", F.struct(*FIELDS).alias("_held")))
    rows = parsed.join(first.join(known, "transaction_id", "left"), "transaction_id", "left")
    is_new = F.col("_held").isNull() & (F.col("_place") == F.col("_first"))
    same = F.col("_values").eqNullSafe(F.coalesce("_held", "_first_values"))
    outcome = F.when(~good, BAD).when(is_new, LOADED).when(same, REPEATED).otherwise(CONFLICTING)
    reason = F.when(outcome == CONFLICTING, "other values than known").otherwise(F.col("reason"))
    return rows.select("file_name", "line_number", *FIELDS, outcome.alias("outcome"), reason.alias("reason"))


LOAD_LANDING_TRANSACTIONS_SQL = """
WITH c AS (SELECT file_name, line_number,
  CASE WHEN trim(transaction_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(transaction_id) END AS transaction_id,
  CASE WHEN trim(account_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(account_id) END AS account_id,
  CASE WHEN trim(merchant_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(merchant_id) END AS merchant_id,
  CASE WHEN trim(transaction_timestamp) IN ('', 'NULL', 'null') THEN NULL ELSE trim(transaction_timestamp) END AS ts_text,
  CASE WHEN trim(amount) IN ('', 'NULL', 'null') THEN NULL ELSE trim(amount) END AS amount_text,
  CASE WHEN trim(currency) IN ('', 'NULL', 'null') THEN NULL ELSE trim(currency) END AS currency,
  CASE WHEN trim(transaction_type) IN ('', 'NULL', 'null') THEN NULL ELSE trim(transaction_type) END AS transaction_type,
  CASE WHEN trim(channel) IN ('', 'NULL', 'null') THEN NULL ELSE trim(channel) END AS channel,
  CASE WHEN trim(description) IN ('', 'NULL', 'null') THEN NULL ELSE trim(description) END AS description,
  CASE WHEN trim(location_city) IN ('', 'NULL', 'null') THEN NULL ELSE trim(location_city) END AS location_city,
  CASE WHEN trim(location_country) IN ('', 'NULL', 'null') THEN NULL ELSE trim(location_country) END AS location_country,
  CASE WHEN trim(latitude) IN ('', 'NULL', 'null') THEN NULL ELSE trim(latitude) END AS lat_text,
  CASE WHEN trim(longitude) IN ('', 'NULL', 'null') THEN NULL ELSE trim(longitude) END AS lon_text,
  CASE WHEN trim(device_type) IN ('', 'NULL', 'null') THEN NULL ELSE trim(device_type) END AS device_type,
  CASE WHEN trim(ip_address) IN ('', 'NULL', 'null') THEN NULL ELSE trim(ip_address) END AS ip_address,
  CASE WHEN trim(status) IN ('', 'NULL', 'null') THEN NULL ELSE trim(status) END AS status,
  CASE WHEN trim(reference_id) IN ('', 'NULL', 'null') THEN NULL ELSE trim(reference_id) END AS reference_id
  FROM txn_landing),
t AS (SELECT *,
  CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS ts,
  CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\\.[0-9]{0,2})?') THEN TRY_CAST(amount_text AS DECIMAL(12,2)) END AS amt,
  CASE WHEN regexp_full_match(lat_text, '-?[0-9]+(\\.[0-9]{0,6})?') THEN TRY_CAST(lat_text AS DECIMAL(10,6)) END AS lat,
  CASE WHEN regexp_full_match(lon_text, '-?[0-9]+(\\.[0-9]{0,6})?') THEN TRY_CAST(lon_text AS DECIMAL(10,6)) END AS lon
  FROM c)
SELECT DISTINCT transaction_id, account_id, merchant_id, ts AS transaction_timestamp, amt AS amount, currency,
  transaction_type, channel, description, location_city, location_country, lat AS latitude, lon AS longitude,
  device_type, ip_address, status, reference_id
FROM t
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND ts_text IS NOT NULL AND amount_text IS NOT NULL
  AND transaction_type IS NOT NULL AND ts IS NOT NULL AND amt IS NOT NULL
  AND (lat_text IS NULL OR lat IS NOT NULL) AND (lon_text IS NULL OR lon IS NOT NULL)
  AND coalesce(length(transaction_id), 0) <= 36 AND coalesce(length(account_id), 0) <= 36
  AND coalesce(length(merchant_id), 0) <= 36 AND coalesce(length(reference_id), 0) <= 36
  AND coalesce(length(description), 0) <= 100 AND coalesce(length(location_city), 0) <= 50
  AND coalesce(length(location_country), 0) <= 50 AND coalesce(length(ip_address), 0) <= 50
  AND coalesce(length(transaction_type), 0) <= 30 AND coalesce(length(currency), 0) <= 10
  AND coalesce(length(channel), 0) <= 20 AND coalesce(length(device_type), 0) <= 20
  AND coalesce(length(status), 0) <= 20
"""
