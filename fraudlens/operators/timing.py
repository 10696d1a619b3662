"""Time-of-day patterns: fraud by hour and period, and a per-transaction time risk score."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import fraud_flag, is_night, iso_weekday, rate_pct, ts_micros
from fraudlens.functions.model import current_labels, customer_transactions, distinct_transactions
from fraudlens.functions.sequence import DEFAULT_BUCKET_SECONDS, MICROS, prior_totals
from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte, pct

DAY_SECONDS = 86400


def _labelled_known(txns: DataFrame, labels: DataFrame) -> DataFrame:
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
    return (distinct_transactions(txns.select("transaction_id", "transaction_timestamp"))
            .join(lab.select("transaction_id", "is_fraud"), "transaction_id"))


# -------- fraud_by_hour
def fraud_by_hour(txns: DataFrame, labels: DataFrame, lift: float = 1.25) -> DataFrame:
    """Fraud rate per hour of day; an hour is high risk above ``lift`` times the overall rate.

    The comparison is exact: fraud_count * N > lift * F * transactions in decimals.
    """
    rows = _labelled_known(txns, labels)
    hourly = rows.groupBy(F.hour("transaction_timestamp").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(fraud_flag()).alias("fraud_count"))
    total = hourly.agg(F.sum("transactions").alias("_n"), F.sum("fraud_count").alias("_f"))
    lift_lit = F.lit(Decimal(str(lift))).cast("decimal(20,6)")
    lhs = F.col("fraud_count").cast("decimal(38,0)") * F.col("_n").cast("decimal(38,0)")
    rhs = lift_lit * F.col("_f").cast("decimal(30,0)") * F.col("transactions").cast("decimal(30,0)")
    return (hourly.crossJoin(F.broadcast(total))
            .select("hour", "transactions", "fraud_count",
                    rate_pct("fraud_count", "transactions").alias("fraud_rate_pct"),
                    (lhs > rhs).alias("high_risk"))
            .orderBy("hour"))


FRAUD_BY_HOUR_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()},
h AS (SELECT CAST(hour(t.transaction_timestamp) AS INTEGER) AS hour, COUNT(*) AS transactions,
        COUNT(*) FILTER (WHERE cur.is_fraud) AS fraud_count
      FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id GROUP BY 1),
tot AS (SELECT SUM(transactions) AS n, SUM(fraud_count) AS f FROM h)
SELECT hour, transactions, fraud_count, {pct("fraud_count", "transactions")} AS fraud_rate_pct,
  CAST(fraud_count AS HUGEINT) * n * 100 > 125 * f * transactions AS high_risk
FROM h, tot ORDER BY hour
"""


# -------- fraud_by_period
def fraud_by_period(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraud rates by ISO day of week (1 = Monday) and night (22:00 up to 06:00) versus day."""
    rows = _labelled_known(txns, labels)
    return (rows.groupBy(iso_weekday("transaction_timestamp").alias("day_of_week"),
                         is_night("transaction_timestamp").alias("is_night"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(fraud_flag()).alias("fraud_count"))
            .withColumn("fraud_rate_pct", rate_pct("fraud_count", "transactions"))
            .orderBy("day_of_week", "is_night"))


FRAUD_BY_PERIOD_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()}
SELECT CAST(isodow(t.transaction_timestamp) AS INTEGER) AS day_of_week,
  (hour(t.transaction_timestamp) >= 22 OR hour(t.transaction_timestamp) < 6) AS is_night,
  COUNT(*) AS transactions, COUNT(*) FILTER (WHERE cur.is_fraud) AS fraud_count,
  {pct("COUNT(*) FILTER (WHERE cur.is_fraud)", "COUNT(*)")} AS fraud_rate_pct
FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


# -------- time_risk_score
def time_risk_score(txns: DataFrame, accounts: DataFrame, min_history: int = 5,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Night (40), weekend (20) and habit (40) points per transaction.

    The habit is the circular mean time of day of the customer's earlier
    transactions: the angle of the mean of their unit vectors. Running sums of
    sine and cosine are carried across time buckets, so no task holds a whole
    busy customer.
    """
    rows = customer_transactions(txns, accounts).select(
        "transaction_id", "customer_id", "transaction_timestamp")
    m = ts_micros("transaction_timestamp")
    rows = rows.withColumn("_m", m)
    secs = F.pmod(F.col("_m"), F.lit(DAY_SECONDS * MICROS)).cast("double") / F.lit(float(MICROS))
    angle = secs * F.lit(2 * math.pi / DAY_SECONDS)
    rows = rows.withColumn("_s", secs)
    hist = prior_totals(rows, "customer_id", "_m", "transaction_id",
                        {"_sin": F.sin(angle), "_cos": F.cos(angle)}, bucket_seconds)
    n = F.nullif(F.col("prior_count"), F.lit(0)).cast("double")
    ms, mc = F.col("_sin") / n, F.col("_cos") / n
    length = F.sqrt(ms * ms + mc * mc)
    mean_hour = F.pmod(F.atan2(ms, mc) * F.lit(24 / (2 * math.pi)), F.lit(24.0))
    d = F.abs(F.col("_s") / F.lit(3600.0) - mean_hour)
    habit = F.when((F.col("prior_count") >= min_history) & (length >= F.lit(1e-9)),
                   F.least(d, F.lit(24.0) - d))
    night = F.when(is_night("transaction_timestamp"), 40).otherwise(0)
    weekend = F.when(F.weekday("transaction_timestamp") >= 5, 20).otherwise(0)
    habit_pts = F.when(habit > 6, 40).otherwise(0)
    return hist.select(
        "transaction_id", "customer_id", night.cast("int").alias("night_points"),
        weekend.cast("int").alias("weekend_points"), habit.alias("habit_distance_hours"),
        habit_pts.cast("int").alias("habit_points"),
        (night + weekend + habit_pts).cast("int").alias("time_risk_score"))


TIME_RISK_SCORE_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT t.transaction_id, a.customer_id, t.transaction_timestamp AS ts,
        CAST(epoch_us(t.transaction_timestamp) % 86400000000 AS DOUBLE) / 1000000.0 AS s
      FROM dt t JOIN accounts a ON t.account_id = a.account_id WHERE a.customer_id IS NOT NULL),
h AS (SELECT *, COUNT(*) OVER w AS n, SUM(sin(2 * pi() * s / 86400)) OVER w AS ss,
        SUM(cos(2 * pi() * s / 86400)) OVER w AS sc
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY ts, transaction_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
d AS (SELECT *, abs(s / 3600.0 - ((atan2(ss / n, sc / n) * 24 / (2 * pi())) % 24 + 24) % 24) AS dd,
        sqrt((ss / n) * (ss / n) + (sc / n) * (sc / n)) AS len FROM h),
e AS (SELECT *, CASE WHEN n >= 5 AND len >= 1e-9 THEN least(dd, 24 - dd) END AS habit FROM d)
SELECT transaction_id, customer_id,
  CAST(CASE WHEN hour(ts) >= 22 OR hour(ts) < 6 THEN 40 ELSE 0 END AS INTEGER) AS night_points,
  CAST(CASE WHEN isodow(ts) >= 6 THEN 20 ELSE 0 END AS INTEGER) AS weekend_points,
  habit AS habit_distance_hours,
  CAST(CASE WHEN habit > 6 THEN 40 ELSE 0 END AS INTEGER) AS habit_points,
  CAST(CASE WHEN hour(ts) >= 22 OR hour(ts) < 6 THEN 40 ELSE 0 END
       + CASE WHEN isodow(ts) >= 6 THEN 20 ELSE 0 END
       + CASE WHEN habit > 6 THEN 40 ELSE 0 END AS INTEGER) AS time_risk_score
FROM e
"""
