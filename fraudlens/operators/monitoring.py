"""Operational monitoring: card-testing bursts at merchants, the alert review backlog, how long
fraud verdicts take to arrive, and each customer's recent exposure to fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import fraud_flag, ts_micros
from fraudlens.functions.model import current_labels, customer_transactions, distinct_transactions
from fraudlens.functions.sequence import MICROS, window_distinct_counts, window_totals
from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte
from fraudlens.operators.kpis import AS_OF, ntz

OPEN_STATUSES = ("Open", "Under Review", "Escalated", "Investigating")
AGE_BANDS = ((1, "<1 day", 1), (2, "1-7 days", 7), (3, "7-30 days", 30), (4, ">=30 days", None))


def merchant_velocity(txns: DataFrame, seconds: int = 300, min_count: int = 10,
                      bucket_seconds: int = 1800) -> DataFrame:
    """Transactions ending a burst of at least ``min_count`` transactions at one merchant
    within ``seconds`` (across all accounts): a sign of card testing.

    Windows are running-total differences per (merchant, time bucket), so the
    busiest merchant costs no more per row than a quiet one.
    """
    rows = (distinct_transactions(txns.select("transaction_id", "merchant_id",
                                              "transaction_timestamp", "amount"))
            .where(F.col("merchant_id").isNotNull())
            .withColumn("_m", ts_micros("transaction_timestamp")))
    totals = window_totals(rows, ["merchant_id"], "_m", "transaction_id", seconds,
                           {"burst_amount": F.col("amount")}, bucket_seconds, "burst_count")
    return (totals.where(F.col("burst_count") >= min_count)
            .select("transaction_id", "merchant_id",
                    F.col("transaction_timestamp").alias("window_end"), "burst_count",
                    F.col("burst_amount").cast("decimal(22,2)").alias("burst_amount")))


MERCHANT_VELOCITY_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT transaction_id, merchant_id, transaction_timestamp AS ts, amount FROM dt
      WHERE merchant_id IS NOT NULL)
SELECT x.transaction_id, x.merchant_id, x.ts AS window_end, COUNT(*) AS burst_count,
  CAST(SUM(y.amount) AS DECIMAL(22,2)) AS burst_amount
FROM r x JOIN r y ON x.merchant_id = y.merchant_id AND y.ts >= x.ts - INTERVAL 300 SECOND
  AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id <= x.transaction_id))
GROUP BY x.transaction_id, x.merchant_id, x.ts HAVING COUNT(*) >= 10
"""


def merchant_velocity_accounts(auths: DataFrame, seconds: int = 300, min_count: int = 10,
                               id_col: str = "auth_id", time_col: str = "auth_timestamp",
                               bucket_seconds: int = 1800) -> DataFrame:
    """Bursts at one merchant with their distinct accounts.

    Card testing tries few cards many times; a busy sale sees as many accounts as payments. One
    row for each payment that ends a window of at least ``min_count``. Repeated ids count once;
    rows without a merchant belong to no burst. Card authorisations and transactions both fit.
    """
    key = F.col(id_col)
    if auths.schema[id_col].dataType.typeName() != "string":
        # As text of one length that sorts like the number, also below zero.
        key = F.lpad(F.hex(key.cast("long").bitwiseXOR(F.lit(-2 ** 63))), 16, "0")
    rows = (auths.select(id_col, "merchant_id", "account_id", time_col, "amount")
            .dropDuplicates([id_col]).where(F.col("merchant_id").isNotNull())
            .withColumn("_key", key).withColumn("_m", ts_micros(time_col)))
    bursts = window_totals(rows, ["merchant_id"], "_m", "_key", seconds,
                           {"burst_amount": F.col("amount")}, bucket_seconds, "burst_count")
    accounts = window_distinct_counts(rows, ["merchant_id"], F.col("account_id"), "_m", "_key",
                                      seconds, bucket_seconds, "account_count")
    return (bursts.where(F.col("burst_count") >= min_count).join(accounts, "_key")
            .select(id_col, "merchant_id", F.col(time_col).alias("burst_end"), "burst_count",
                    "account_count", F.col("burst_amount").cast("decimal(22,2)").alias("burst_amount")))


MERCHANT_VELOCITY_ACCOUNTS_SQL = """
SELECT x.auth_id, x.merchant_id, x.auth_timestamp AS burst_end, COUNT(*) AS burst_count,
  COUNT(DISTINCT y.account_id) AS account_count, CAST(SUM(y.amount) AS DECIMAL(22,2)) AS burst_amount
FROM card_auths x JOIN card_auths y ON x.merchant_id = y.merchant_id
  AND y.auth_timestamp >= x.auth_timestamp - INTERVAL 300 SECOND
  AND (y.auth_timestamp, y.auth_id) <= (x.auth_timestamp, x.auth_id)
GROUP BY x.auth_id, x.merchant_id, x.auth_timestamp HAVING COUNT(*) >= 10
"""


def alert_backlog_age(alerts: DataFrame, as_of=AS_OF) -> DataFrame:
    """Alerts still open at ``as_of`` (raised by then, not resolved by then) per age band and
    severity as stored, oldest band first."""
    end = ntz(as_of)
    age_days = F.timestamp_diff("SECOND", F.col("alert_timestamp"), end) / F.lit(86400.0)
    band = (F.when(age_days < 1, 1).when(age_days < 7, 2).when(age_days < 30, 3).otherwise(4))
    names = F.element_at(F.array(*[F.lit(b[1]) for b in AGE_BANDS]), band)
    still_open = (F.col("status").isin(*OPEN_STATUSES)
                  | (F.col("resolved_at").isNotNull() & (F.col("resolved_at") > end)))
    rows = alerts.where(F.col("alert_timestamp").isNotNull() & (F.col("alert_timestamp") <= end)
                        & still_open)
    return (rows.groupBy(band.cast("int").alias("band_order"), names.alias("age_band"), "severity")
            .agg(F.count(F.lit(1)).alias("open_alerts"),
                 F.min("alert_timestamp").alias("oldest_alert"))
            .orderBy(F.col("band_order").desc(), F.col("severity").asc_nulls_last()))


ALERT_BACKLOG_AGE_SQL = """
WITH o AS (SELECT *, (epoch(TIMESTAMP '2024-04-01 00:00:00') - epoch(alert_timestamp)) / 86400.0 AS age
           FROM alerts WHERE alert_timestamp IS NOT NULL AND alert_timestamp <= TIMESTAMP '2024-04-01 00:00:00'
             AND (status IN ('Open', 'Under Review', 'Escalated', 'Investigating')
                  OR (resolved_at IS NOT NULL AND resolved_at > TIMESTAMP '2024-04-01 00:00:00')))
SELECT CAST(CASE WHEN age < 1 THEN 1 WHEN age < 7 THEN 2 WHEN age < 30 THEN 3 ELSE 4 END AS INTEGER) AS band_order,
  ['<1 day', '1-7 days', '7-30 days', '>=30 days'][CASE WHEN age < 1 THEN 1 WHEN age < 7 THEN 2
                                                        WHEN age < 30 THEN 3 ELSE 4 END] AS age_band,
  severity, COUNT(*) AS open_alerts, MIN(alert_timestamp) AS oldest_alert
FROM o GROUP BY 1, 2, 3 ORDER BY band_order DESC, severity ASC NULLS LAST
"""


def label_latency(txns: DataFrame, labels: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Minutes from transaction to its current label, per detection method: count, mean and
    approximate median and 95th percentile, to size how far back incremental reports look."""
    lab = current_labels(labels, ("label_id", "labeled_at", "detection_method"))
    rows = (distinct_transactions(txns.select("transaction_id", "transaction_timestamp"))
            .join(lab.where(F.col("labeled_at").isNotNull()), "transaction_id")
            .withColumn("_min", (ts_micros("labeled_at") - ts_micros("transaction_timestamp"))
                        .cast("double") / F.lit(60.0 * MICROS)))
    q = F.percentile_approx("_min", [0.5, 0.95], accuracy)
    return (rows.groupBy("detection_method")
            .agg(F.count(F.lit(1)).alias("labels"), F.avg("_min").alias("mean_minutes"),
                 q.alias("_q"))
            .select("detection_method", "labels", "mean_minutes",
                    F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p95_minutes")))


LABEL_LATENCY_COUNTS_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()}
SELECT cur.detection_method, COUNT(*) AS labels,
  AVG((epoch_us(cur.labeled_at) - epoch_us(t.transaction_timestamp)) / 60000000.0) AS mean_minutes
FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id WHERE cur.labeled_at IS NOT NULL
GROUP BY cur.detection_method
"""


MATURITY_DAYS = (1, 3, 7, 14, 30)


def fraud_label_maturity(txns: DataFrame, labels: DataFrame, as_of=AS_OF,
                         ages: tuple[int, ...] = MATURITY_DAYS) -> DataFrame:
    """How much of each week's fraud was known some days after the transactions.

    Verdicts arrive late, so the newest weeks always look better than they are. A transaction is
    known fraud at an age when the latest label given by then says so. Ages that a week has not
    reached by ``as_of`` have no row; ``known_share`` compares with the last of ``ages``.
    """
    given = (labels.where(F.col("labeled_at").isNotNull())
             .select("transaction_id", "labeled_at", "label_id", "is_fraud"))
    verdict = F.struct("labeled_at", "label_id", "is_fraud")
    delay = ts_micros("labeled_at") - ts_micros("transaction_timestamp")
    known = (distinct_transactions(txns.select("transaction_id", "transaction_timestamp", "amount"))
             .join(given, "transaction_id", "left")
             .groupBy("transaction_id", "transaction_timestamp", "amount")
             .agg(*[F.max(F.when(delay <= age * 86400 * MICROS, verdict)).alias(f"at_{age}")
                    for age in ages]))
    week = F.date_trunc("week", F.col("transaction_timestamp")).cast("date")
    fraud = {age: fraud_flag(f"at_{age}.is_fraud") for age in ages}
    weeks = known.groupBy(week.alias("week_start")).agg(
        F.count("*").alias("txn_count"),
        *[F.count_if(fraud[age]).alias(f"count_{age}") for age in ages],
        *[F.sum(F.when(fraud[age], F.col("amount")).otherwise(0)).alias(f"amount_{age}") for age in ages])
    reached = lambda age: F.date_add("week_start", 7 + age).cast("timestamp_ntz") <= ntz(as_of)
    final = F.when(reached(F.lit(ages[-1])), F.nullif(F.col(f"count_{ages[-1]}"), F.lit(0)))
    rows = F.array(*[F.struct(F.lit(age).alias("age_days"), F.col(f"count_{age}").alias("n"),
                              F.col(f"amount_{age}").cast("decimal(22,2)").alias("amount"))
                     for age in ages])
    return (weeks.select("week_start", "txn_count", final.alias("final"), F.explode(rows).alias("at"))
            .where(reached(F.col("at.age_days")))
            .select("week_start", "at.age_days", "txn_count", F.col("at.n").alias("known_fraud_count"),
                    F.col("at.amount").alias("known_fraud_amount"),
                    (F.col("at.n") / F.col("final")).alias("known_share")))


FRAUD_LABEL_MATURITY_SQL = f"""
WITH {distinct_txns_cte()},
seen AS (SELECT t.transaction_id, t.amount, CAST(date_trunc('week', t.transaction_timestamp) AS DATE) AS week_start,
    a.age, arg_max(coalesce(l.is_fraud, false), (l.labeled_at, l.label_id)) AS fraud
  FROM dt t CROSS JOIN (SELECT unnest([1, 3, 7, 14, 30]) AS age) a
  LEFT JOIN fraud_labels l ON l.transaction_id = t.transaction_id
    AND l.labeled_at <= t.transaction_timestamp + a.age * INTERVAL 1 DAY
  GROUP BY ALL),
weeks AS (SELECT week_start, CAST(age AS INTEGER) AS age_days, COUNT(*) AS txn_count,
    COUNT(*) FILTER (WHERE fraud) AS known_fraud_count,
    CAST(COALESCE(SUM(amount) FILTER (WHERE fraud), 0) AS DECIMAL(22,2)) AS known_fraud_amount
  FROM seen GROUP BY ALL HAVING week_start + (7 + age) * INTERVAL 1 DAY <= TIMESTAMP '2024-04-01 00:00:00')
SELECT w.*, w.known_fraud_count / NULLIF(f.known_fraud_count, 0) AS known_share
FROM weeks w LEFT JOIN weeks f ON f.week_start = w.week_start AND f.age_days = 30
"""


def customer_fraud_exposure_trend(txns: DataFrame, accounts: DataFrame, labels: DataFrame,
                                  as_of=AS_OF, days: int = 30) -> DataFrame:
    """Each customer's transactions and fraud amount over the last ``days`` days, day by day.

    Transactions are first added up per customer and day; each of these days then counts towards
    the following ones, so the work grows with active days and not with a busy customer's rows.
    """
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
    rows = (customer_transactions(txns.where(F.col("transaction_timestamp") < ntz(as_of)), accounts)
            .join(lab.select("transaction_id", "is_fraud"), "transaction_id", "left"))
    fraud = fraud_flag()
    daily = rows.groupBy("customer_id", F.to_date("transaction_timestamp").alias("day")).agg(
        F.count("*").alias("n"), F.count_if(fraud).alias("frauds"),
        F.sum(F.when(fraud, F.col("amount")).otherwise(0)).alias("lost"))
    last = F.to_date(ntz(as_of) - F.expr("INTERVAL '0.000001' SECOND"))
    covered = F.sequence("day", F.least(F.date_add("day", days - 1), last))
    return (daily.withColumn("exposure_date", F.explode(covered)).groupBy("customer_id", "exposure_date")
            .agg(F.sum("n").alias("txn_count"), F.sum("frauds").alias("fraud_count"),
                 F.sum("lost").cast("decimal(22,2)").alias("fraud_amount")))


CUSTOMER_FRAUD_EXPOSURE_TREND_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()},
r AS (SELECT a.customer_id, CAST(t.transaction_timestamp AS DATE) AS day, t.amount,
    COALESCE(cur.is_fraud, false) AS fraud
  FROM dt t JOIN accounts a ON t.account_id = a.account_id
  LEFT JOIN cur ON t.transaction_id = cur.transaction_id
  WHERE a.customer_id IS NOT NULL AND t.transaction_timestamp < TIMESTAMP '2024-04-01 00:00:00'),
d AS (SELECT CAST(unnest(generate_series((SELECT MIN(day) FROM r), DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE)
  AS exposure_date)
SELECT r.customer_id, d.exposure_date, COUNT(*) AS txn_count, COUNT(*) FILTER (WHERE fraud) AS fraud_count,
  CAST(COALESCE(SUM(amount) FILTER (WHERE fraud), 0) AS DECIMAL(22,2)) AS fraud_amount
FROM d JOIN r ON r.day BETWEEN d.exposure_date - 29 AND d.exposure_date GROUP BY ALL
"""
