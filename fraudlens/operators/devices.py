"""Device and network anomalies.

Transactions carry no device id, so a device fingerprint stands in for one:
(device_type, ip_address), where a NULL device_type is a value of its own.
Only distinct transactions with a non-NULL ip_address take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import ts_micros
from fraudlens.functions.model import distinct_transactions
from fraudlens.functions.sequence import (DEFAULT_BUCKET_SECONDS, previous_row,
                                          window_distinct_counts)
from fraudlens.functions.sqltext import distinct_txns_cte

FINGERPRINT = ("device_type", "ip_address")


def fingerprint() -> Column:
    """One comparable value per (device_type, ip_address), keeping NULL device types apart."""
    return F.to_json(F.struct(*[F.col(c) for c in FINGERPRINT]))


def _ip_rows(txns: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Transactions with an IP address; ``rows`` may supply the distinct ones."""
    rows = distinct_transactions(txns) if rows is None else rows
    return (rows.where(F.col("ip_address").isNotNull())
            .select("transaction_id", "account_id", "transaction_timestamp", "device_type",
                    "ip_address", "location_country")
            .withColumn("_m", ts_micros("transaction_timestamp")))


# -------- multi_device_accounts
def multi_device_accounts(txns: DataFrame, seconds: int = 3600, min_count: int = 2,
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Accounts with a window of ``seconds`` holding at least ``min_count`` fingerprints.

    Distinct fingerprints and IPs per window are interval-stabbing counts
    (``window_distinct_counts``), so a dense account costs no more per row.
    """
    rows = _ip_rows(txns)
    fps = window_distinct_counts(rows, ["account_id"], fingerprint(), "_m", "transaction_id",
                                 seconds, bucket_seconds, "fps")
    ips = window_distinct_counts(rows, ["account_id"], F.col("ip_address"), "_m",
                                 "transaction_id", seconds, bucket_seconds, "ips")
    w = rows.select("transaction_id", "account_id", "transaction_timestamp").join(
        fps, "transaction_id").join(ips, "transaction_id")
    hit = F.col("fps") >= min_count
    return (w.groupBy("account_id")
            .agg(F.max("fps").cast("long").alias("max_fingerprints"),
                 F.max("ips").cast("long").alias("max_ips"),
                 F.min(F.when(hit, F.col("transaction_timestamp"))).alias("first_hit"))
            .where(F.col("max_fingerprints") >= min_count))


MULTI_DEVICE_ACCOUNTS_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT transaction_id, account_id, transaction_timestamp AS ts, device_type, ip_address
      FROM dt WHERE ip_address IS NOT NULL),
w AS (SELECT x.account_id, x.transaction_id, x.ts,
        COUNT(DISTINCT (coalesce(y.device_type, chr(0)), y.device_type IS NULL, y.ip_address)) AS fps,
        COUNT(DISTINCT y.ip_address) AS ips
      FROM r x JOIN r y ON x.account_id = y.account_id AND y.ts >= x.ts - INTERVAL 3600 SECOND
        AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id <= x.transaction_id))
      GROUP BY 1, 2, 3)
SELECT account_id, MAX(fps) AS max_fingerprints, MAX(ips) AS max_ips,
  MIN(ts) FILTER (WHERE fps >= 2) AS first_hit
FROM w GROUP BY account_id HAVING MAX(fps) >= 2
"""


def _first_ids(rows: DataFrame, keys: list) -> DataFrame:
    return (rows.groupBy(*keys).agg(F.min(F.struct("_m", "transaction_id")).alias("_f"))
            .select(F.col("_f.transaction_id").alias("transaction_id")))


# -------- new_device_flags
def new_device_flags(txns: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Whether each transaction's fingerprint is new to its account (never the first one).

    First uses are found by aggregates over (account, fingerprint) and joined
    back on transaction_id, so no task scans a whole busy account. ``rows`` may
    supply the distinct transactions.
    """
    rows = _ip_rows(txns, rows)
    first_fp = _first_ids(rows, ["account_id", *FINGERPRINT])
    first_acct = _first_ids(rows, ["account_id"])
    new = (first_fp.join(first_acct, "transaction_id", "left_anti")
           .select("transaction_id", F.lit(True).alias("_new")))
    return (rows.join(new, "transaction_id", "left")
            .select("transaction_id", "account_id", "device_type", "ip_address",
                    F.coalesce(F.col("_new"), F.lit(False)).alias("new_device")))


NEW_DEVICE_FLAGS_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT transaction_id, account_id, transaction_timestamp AS ts, device_type, ip_address
      FROM dt WHERE ip_address IS NOT NULL)
SELECT x.transaction_id, x.account_id, x.device_type, x.ip_address,
  EXISTS (SELECT 1 FROM r y WHERE y.account_id = x.account_id
          AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id < x.transaction_id)))
  AND NOT EXISTS (SELECT 1 FROM r y WHERE y.account_id = x.account_id
          AND y.device_type IS NOT DISTINCT FROM x.device_type AND y.ip_address = x.ip_address
          AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id < x.transaction_id))) AS new_device
FROM r x
"""


# -------- shared_devices
def shared_devices(txns: DataFrame, min_accounts: int = 2, rows: DataFrame | None = None) -> DataFrame:
    """Fingerprints used by at least ``min_accounts`` accounts; ``rows`` may supply the distinct
    transactions."""
    rows = _ip_rows(txns, rows)
    return (rows.groupBy(*FINGERPRINT)
            .agg(F.count_distinct("account_id").alias("account_count"),
                 F.count(F.lit(1)).alias("transaction_count"),
                 F.min("transaction_timestamp").alias("first_seen"),
                 F.max("transaction_timestamp").alias("last_seen"))
            .where(F.col("account_count") >= min_accounts))


SHARED_DEVICES_SQL = f"""
WITH {distinct_txns_cte()}
SELECT device_type, ip_address, COUNT(DISTINCT account_id) AS account_count, COUNT(*) AS transaction_count,
  MIN(transaction_timestamp) AS first_seen, MAX(transaction_timestamp) AS last_seen
FROM dt WHERE ip_address IS NOT NULL
GROUP BY device_type, ip_address HAVING COUNT(DISTINCT account_id) >= 2
"""


# -------- ip_changes
def ip_changes(txns: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
               rows: DataFrame | None = None) -> DataFrame:
    """Transactions whose IP differs from the account's last known (non-NULL) IP; ``rows`` may
    supply the distinct transactions."""
    rows = _ip_rows(txns, rows).select("transaction_id", "account_id", "transaction_timestamp",
                                 "ip_address", "_m")
    prev = previous_row(rows, "account_id", "_m", "transaction_id", ["ip_address"], bucket_seconds)
    return (prev.where(F.col("prev").isNotNull()
                       & (F.col("prev.ip_address") != F.col("ip_address")))
            .select("transaction_id", "account_id", "transaction_timestamp",
                    F.col("prev.ip_address").alias("previous_ip"), "ip_address"))


IP_CHANGES_SQL = f"""
WITH {distinct_txns_cte()},
p AS (SELECT transaction_id, account_id, transaction_timestamp, ip_address,
        LAG(ip_address) OVER (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id) AS previous_ip
      FROM dt WHERE ip_address IS NOT NULL)
SELECT transaction_id, account_id, transaction_timestamp, previous_ip, ip_address
FROM p WHERE previous_ip IS NOT NULL AND previous_ip <> ip_address
"""


# -------- device_location_mismatch
def device_location_mismatch(txns: DataFrame) -> DataFrame:
    """Transactions whose country differs from where the account first used that fingerprint."""
    rows = _ip_rows(txns).where(F.col("location_country").isNotNull())
    home = (rows.groupBy("account_id", *FINGERPRINT)
            .agg(F.min(F.struct("_m", "transaction_id", "location_country")).alias("_f"))
            .select(F.col("account_id").alias("_a"), F.col("device_type").alias("_d"),
                    F.col("ip_address").alias("_i"),
                    F.col("_f.location_country").alias("home_country")))
    cond = [rows.account_id == home._a, rows.ip_address == home._i,
            rows.device_type.eqNullSafe(home._d)]
    return (rows.join(home, cond)
            .where(F.col("location_country") != F.col("home_country"))
            .select("transaction_id", "account_id", "device_type", "ip_address", "home_country",
                    "location_country"))


DEVICE_LOCATION_MISMATCH_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT * FROM dt WHERE ip_address IS NOT NULL AND location_country IS NOT NULL),
h AS (SELECT account_id, device_type, ip_address, location_country AS home_country FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id, device_type, ip_address
                                     ORDER BY transaction_timestamp, transaction_id) AS k FROM r) WHERE k = 1)
SELECT r.transaction_id, r.account_id, r.device_type, r.ip_address, h.home_country, r.location_country
FROM r JOIN h ON r.account_id = h.account_id AND r.ip_address = h.ip_address
  AND r.device_type IS NOT DISTINCT FROM h.device_type
WHERE r.location_country <> h.home_country
"""
