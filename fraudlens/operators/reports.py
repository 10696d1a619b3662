"""Fraud reports over the six-table model.

These reproduce the reporting views and verified questions of the model:
per-customer and per-merchant summaries, daily metrics, fraud by channel and
month, the highest-risk customers and the load checks. Facts are aggregated
below the joins to their parents wherever the grain allows, so one busy
merchant or account is combined map-side instead of landing in one task, and
the only wide shuffles are keyed on the evenly spread ``transaction_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.expressions import fraud_flag, mean_half_up, rate_pct
from fraudlens.functions.model import current_labels, distinct_transactions
from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte, pct

AMOUNT_SUM = "decimal(22,2)"


def _fraud_amount(amount: str = "amount", is_fraud: str = "is_fraud"):
    return F.when(fraud_flag(is_fraud), F.col(amount))


def _labelled_rows(txns: DataFrame, labels: DataFrame, how: str) -> DataFrame:
    """Transactions joined to their label rows as stored (replays and extra labels multiply)."""
    return txns.join(labels.select("transaction_id", "is_fraud"), "transaction_id", how)


def _activity_by(rows: DataFrame, key: str) -> DataFrame:
    """Partial fraud measures of joined transaction rows per ``key``."""
    return rows.groupBy(key).agg(
        F.count("transaction_id").alias("n"),
        F.sum("amount").alias("amt"),
        F.min("transaction_timestamp").alias("first_ts"),
        F.max("transaction_timestamp").alias("last_ts"),
        F.count_if(fraud_flag()).alias("nf"),
        F.sum(_fraud_amount()).alias("famt"),
    )


# -------- transaction_summary
def transaction_summary(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                        labels: DataFrame) -> DataFrame:
    """Per-customer transaction and fraud summary; idle customers keep a row of zeros/NULLs.

    Every customers row appears once. Transactions reach a customer through its
    accounts, and labels are left-joined as stored, so replays and second labels
    count again, as in the summary view.
    """
    per_account = _activity_by(_labelled_rows(txns, labels, "left"), "account_id")
    per_customer = (accounts.select("account_id", "customer_id")
                    .join(per_account, "account_id")
                    .groupBy("customer_id").agg(
                        F.sum("n").alias("n"), F.sum("amt").alias("amt"),
                        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                        F.sum("nf").alias("nf"), F.sum("famt").alias("famt")))
    total = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    fraud = F.coalesce(F.col("nf"), F.lit(0)).cast("long")
    return (customers.select("customer_id", "customer_name", "customer_segment", "risk_score")
            .join(per_customer, "customer_id", "left")
            .select(
                "customer_id", "customer_name", "customer_segment",
                F.col("risk_score").alias("customer_risk_score"),
                total.alias("total_transactions"),
                F.col("amt").cast(AMOUNT_SUM).alias("total_amount"),
                mean_half_up("amt", "n", 2, 6, 16).alias("avg_transaction_amount"),
                F.col("first_ts").alias("first_transaction"),
                F.col("last_ts").alias("last_transaction"),
                fraud.alias("fraud_count"),
                F.coalesce(F.col("famt"), F.lit(0)).cast(AMOUNT_SUM).alias("fraud_amount"),
                rate_pct(fraud, total, 2).alias("fraud_rate_pct")))


TRANSACTION_SUMMARY_SQL = f"""
SELECT c.customer_id, c.customer_name, c.customer_segment, c.risk_score AS customer_risk_score,
  COUNT(t.transaction_id) AS total_transactions,
  CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_amount,
  CAST(CAST((20000 * CAST(SUM(t.amount) * 100 AS HUGEINT) + COUNT(t.amount))
       // (2 * NULLIF(COUNT(t.amount), 0)) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(16,6))
    AS avg_transaction_amount,
  MIN(t.transaction_timestamp) AS first_transaction,
  MAX(t.transaction_timestamp) AS last_transaction,
  COUNT(*) FILTER (WHERE l.is_fraud) AS fraud_count,
  CAST(COALESCE(SUM(t.amount) FILTER (WHERE l.is_fraud), 0) AS DECIMAL(22,2)) AS fraud_amount,
  {pct("COUNT(*) FILTER (WHERE l.is_fraud)", "COUNT(t.transaction_id)")} AS fraud_rate_pct
FROM customers c
LEFT JOIN accounts a ON c.customer_id = a.customer_id
LEFT JOIN txns t ON a.account_id = t.account_id
LEFT JOIN fraud_labels l ON t.transaction_id = l.transaction_id
GROUP BY c.customer_id, c.customer_name, c.customer_segment, c.risk_score
"""


# -------- daily_fraud_metrics
def daily_fraud_metrics(txns: DataFrame, labels: DataFrame, alerts: DataFrame) -> DataFrame:
    """Daily metrics with alert counts, newest day first, keeping the view's alert fan-out.

    Each stored transaction row is left-joined to its labels and to its alerts,
    so a transaction with two alerts counts twice in the transaction totals;
    alert_count alone is distinct. All three inputs meet on transaction_id in
    one co-partitioned stage.
    """
    rows = (txns.select("transaction_id", "transaction_timestamp", "amount")
            .join(labels.select("transaction_id", "is_fraud"), "transaction_id", "left")
            .join(alerts.where(F.col("transaction_id").isNotNull())
                  .select("transaction_id", "alert_id", "severity", "status"),
                  "transaction_id", "left"))
    agg = (rows.groupBy(F.to_date("transaction_timestamp").alias("transaction_date"))
           .agg(F.count(F.lit(1)).alias("total_transactions"),
                F.sum("amount").cast(AMOUNT_SUM).alias("total_amount"),
                F.count_if(fraud_flag()).alias("fraud_transactions"),
                F.coalesce(F.sum(_fraud_amount()), F.lit(0)).cast(AMOUNT_SUM).alias("fraud_amount"),
                F.count_distinct("alert_id").alias("alert_count"),
                F.count_if(F.col("severity") == "Critical").alias("critical_alerts"),
                F.count_if(F.col("severity") == "High").alias("high_alerts"),
                F.count_if(F.col("status") == "Resolved").alias("resolved_alerts")))
    return (agg.select("transaction_date", "total_transactions", "total_amount",
                       "fraud_transactions", "fraud_amount",
                       rate_pct("fraud_transactions", "total_transactions", 4).alias("fraud_rate_pct"),
                       "alert_count", "critical_alerts", "high_alerts", "resolved_alerts")
            .orderBy(F.col("transaction_date").desc()))


DAILY_FRAUD_METRICS_SQL = f"""
SELECT CAST(t.transaction_timestamp AS DATE) AS transaction_date,
  COUNT(*) AS total_transactions,
  CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_amount,
  COUNT(*) FILTER (WHERE l.is_fraud) AS fraud_transactions,
  CAST(COALESCE(SUM(t.amount) FILTER (WHERE l.is_fraud), 0) AS DECIMAL(22,2)) AS fraud_amount,
  {pct("COUNT(*) FILTER (WHERE l.is_fraud)", "COUNT(*)", 4)} AS fraud_rate_pct,
  COUNT(DISTINCT a.alert_id) AS alert_count,
  COUNT(*) FILTER (WHERE a.severity = 'Critical') AS critical_alerts,
  COUNT(*) FILTER (WHERE a.severity = 'High') AS high_alerts,
  COUNT(*) FILTER (WHERE a.status = 'Resolved') AS resolved_alerts
FROM txns t
LEFT JOIN fraud_labels l ON t.transaction_id = l.transaction_id
LEFT JOIN alerts a ON t.transaction_id = a.transaction_id
GROUP BY 1 ORDER BY 1 DESC
"""


# -------- daily_fraud_metrics_exact
def daily_fraud_metrics_exact(txns: DataFrame, labels: DataFrame, alerts: DataFrame) -> DataFrame:
    """Daily metrics with every transaction and alert counted once (KPI grain)."""
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
    per_txn_alerts = (alerts.where(F.col("transaction_id").isNotNull())
                      .dropDuplicates(["alert_id", "transaction_id"])
                      .groupBy("transaction_id").agg(
                          F.count("alert_id").alias("na"),
                          F.count_if(F.col("severity") == "Critical").alias("nc"),
                          F.count_if(F.col("severity") == "High").alias("nh"),
                          F.count_if(F.col("status") == "Resolved").alias("nr")))
    rows = (distinct_transactions(txns).select("transaction_id", "transaction_timestamp", "amount")
            .join(lab.select("transaction_id", "is_fraud"), "transaction_id", "left")
            .join(per_txn_alerts, "transaction_id", "left"))

    def zsum(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    agg = (rows.groupBy(F.to_date("transaction_timestamp").alias("transaction_date"))
           .agg(F.count(F.lit(1)).alias("total_transactions"),
                F.sum("amount").cast(AMOUNT_SUM).alias("total_amount"),
                F.count_if(fraud_flag()).alias("fraud_transactions"),
                F.coalesce(F.sum(_fraud_amount()), F.lit(0)).cast(AMOUNT_SUM).alias("fraud_amount"),
                zsum("na").alias("alert_count"), zsum("nc").alias("critical_alerts"),
                zsum("nh").alias("high_alerts"), zsum("nr").alias("resolved_alerts")))
    return (agg.select("transaction_date", "total_transactions", "total_amount",
                       "fraud_transactions", "fraud_amount",
                       rate_pct("fraud_transactions", "total_transactions", 4).alias("fraud_rate_pct"),
                       "alert_count", "critical_alerts", "high_alerts", "resolved_alerts")
            .orderBy(F.col("transaction_date").desc()))


DAILY_FRAUD_METRICS_EXACT_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()},
al AS (SELECT transaction_id, COUNT(DISTINCT alert_id) AS na,
         COUNT(DISTINCT alert_id) FILTER (WHERE severity = 'Critical') AS nc,
         COUNT(DISTINCT alert_id) FILTER (WHERE severity = 'High') AS nh,
         COUNT(DISTINCT alert_id) FILTER (WHERE status = 'Resolved') AS nr
       FROM alerts WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT CAST(t.transaction_timestamp AS DATE) AS transaction_date,
  COUNT(*) AS total_transactions,
  CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_amount,
  COUNT(*) FILTER (WHERE cur.is_fraud) AS fraud_transactions,
  CAST(COALESCE(SUM(t.amount) FILTER (WHERE cur.is_fraud), 0) AS DECIMAL(22,2)) AS fraud_amount,
  {pct("COUNT(*) FILTER (WHERE cur.is_fraud)", "COUNT(*)", 4)} AS fraud_rate_pct,
  CAST(COALESCE(SUM(al.na), 0) AS BIGINT) AS alert_count,
  CAST(COALESCE(SUM(al.nc), 0) AS BIGINT) AS critical_alerts,
  CAST(COALESCE(SUM(al.nh), 0) AS BIGINT) AS high_alerts,
  CAST(COALESCE(SUM(al.nr), 0) AS BIGINT) AS resolved_alerts
FROM dt t LEFT JOIN cur ON t.transaction_id = cur.transaction_id
LEFT JOIN al ON t.transaction_id = al.transaction_id
GROUP BY 1 ORDER BY 1 DESC
"""


# -------- merchant_risk
def merchant_risk(merchants: DataFrame, txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-merchant volume and fraud metrics, idle merchants included, highest rate first."""
    per_merchant = _activity_by(
        _labelled_rows(txns.where(F.col("merchant_id").isNotNull()), labels, "left"), "merchant_id")
    total = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    fraud = F.coalesce(F.col("nf"), F.lit(0)).cast("long")
    return (merchants.select("merchant_id", "merchant_name", "category", "risk_rating", "is_verified")
            .join(per_merchant, "merchant_id", "left")
            .select("merchant_id", "merchant_name", "category", "risk_rating", "is_verified",
                    total.alias("total_transactions"),
                    F.col("amt").cast(AMOUNT_SUM).alias("total_volume"),
                    fraud.alias("fraud_count"),
                    F.coalesce(F.col("famt"), F.lit(0)).cast(AMOUNT_SUM).alias("fraud_volume"),
                    rate_pct(fraud, total, 2).alias("fraud_rate_pct"))
            .orderBy(F.col("fraud_rate_pct").desc_nulls_first(), F.col("merchant_id").asc()))


MERCHANT_RISK_SQL = f"""
SELECT m.merchant_id, m.merchant_name, m.category, m.risk_rating, m.is_verified,
  COUNT(t.transaction_id) AS total_transactions,
  CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_volume,
  COUNT(*) FILTER (WHERE l.is_fraud) AS fraud_count,
  CAST(COALESCE(SUM(t.amount) FILTER (WHERE l.is_fraud), 0) AS DECIMAL(22,2)) AS fraud_volume,
  {pct("COUNT(*) FILTER (WHERE l.is_fraud)", "COUNT(t.transaction_id)")} AS fraud_rate_pct
FROM merchants m
LEFT JOIN txns t ON m.merchant_id = t.merchant_id
LEFT JOIN fraud_labels l ON t.transaction_id = l.transaction_id
GROUP BY m.merchant_id, m.merchant_name, m.category, m.risk_rating, m.is_verified
ORDER BY fraud_rate_pct DESC NULLS FIRST, m.merchant_id
"""


# -------- total_fraud_amount
def total_fraud_amount(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum of amount over labelled transaction rows marked fraud; NULL when there are none."""
    rows = _labelled_rows(txns.select("transaction_id", "amount"), labels, "inner")
    return rows.where(F.col("is_fraud")).agg(
        F.sum("amount").cast(AMOUNT_SUM).alias("total_fraud_amount"))


TOTAL_FRAUD_AMOUNT_SQL = """
SELECT CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_fraud_amount
FROM txns t JOIN fraud_labels l ON t.transaction_id = l.transaction_id
WHERE l.is_fraud
"""


# -------- fraud_rate_by_channel
def fraud_rate_by_channel(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraud rate per channel value as stored, over labelled rows, highest rate first."""
    rows = _labelled_rows(txns.select("transaction_id", "channel"), labels, "inner")
    return (rows.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.count_if(fraud_flag()).alias("fraud_count"))
            .withColumn("fraud_rate_pct", rate_pct("fraud_count", "total_transactions", 2))
            .orderBy(F.col("fraud_rate_pct").desc(), F.col("channel").asc_nulls_last()))


FRAUD_RATE_BY_CHANNEL_SQL = f"""
SELECT t.channel, COUNT(*) AS total_transactions,
  COUNT(*) FILTER (WHERE l.is_fraud) AS fraud_count,
  {pct("COUNT(*) FILTER (WHERE l.is_fraud)", "COUNT(*)")} AS fraud_rate_pct
FROM txns t JOIN fraud_labels l ON t.transaction_id = l.transaction_id
GROUP BY t.channel
ORDER BY fraud_rate_pct DESC, t.channel ASC NULLS LAST
"""


# -------- high_risk_customers
def high_risk_customers(customers: DataFrame, alerts: DataFrame, above: float = 70,
                        k: int = 20) -> DataFrame:
    """The k highest-scoring (name, segment, score) groups above a threshold, with alert counts.

    Alerts are counted per customer first (an alert has one customer), so the
    join carries one row per customer rather than one per alert.
    """
    per_customer = (alerts.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count_distinct("alert_id").alias("na")))
    groups = (customers.where(F.col("risk_score") > F.lit(above))
              .join(per_customer, "customer_id", "left")
              .groupBy("customer_name", "customer_segment", "risk_score")
              .agg(F.coalesce(F.sum("na"), F.lit(0)).cast("long").alias("alert_count")))
    return groups.orderBy(F.col("risk_score").desc(), F.col("customer_name").asc_nulls_last(),
                          F.col("customer_segment").asc_nulls_last()).limit(k)


HIGH_RISK_CUSTOMERS_SQL = """
SELECT c.customer_name, c.customer_segment, c.risk_score, COUNT(DISTINCT a.alert_id) AS alert_count
FROM customers c LEFT JOIN alerts a ON c.customer_id = a.customer_id
WHERE c.risk_score > 70
GROUP BY c.customer_name, c.customer_segment, c.risk_score
ORDER BY c.risk_score DESC, c.customer_name ASC NULLS LAST, c.customer_segment ASC NULLS LAST
LIMIT 20
"""


# -------- monthly_fraud_trend
def monthly_fraud_trend(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Monthly labelled-transaction counts, fraud counts and fraud amount, newest month first."""
    rows = _labelled_rows(txns.select("transaction_id", "transaction_timestamp", "amount"),
                          labels, "inner")
    month = F.date_trunc("month", "transaction_timestamp").cast("timestamp_ntz")
    return (rows.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("total_transactions"),
                 F.count_if(fraud_flag()).alias("fraud_count"),
                 F.coalesce(F.sum(_fraud_amount()), F.lit(0)).cast(AMOUNT_SUM).alias("fraud_amount"))
            .orderBy(F.col("month").desc()))


MONTHLY_FRAUD_TREND_SQL = """
SELECT CAST(date_trunc('month', t.transaction_timestamp) AS TIMESTAMP) AS month,
  COUNT(*) AS total_transactions,
  COUNT(*) FILTER (WHERE l.is_fraud) AS fraud_count,
  CAST(COALESCE(SUM(t.amount) FILTER (WHERE l.is_fraud), 0) AS DECIMAL(22,2)) AS fraud_amount
FROM txns t JOIN fraud_labels l ON t.transaction_id = l.transaction_id
GROUP BY 1 ORDER BY 1 DESC
"""


# -------- fraud_count_by_name
def fraud_count_by_name(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                        labels: DataFrame) -> DataFrame:
    """Transaction and fraud counts per customer name as stored (namesakes merge)."""
    per_account = (_labelled_rows(txns.select("transaction_id", "account_id"), labels, "left")
                   .groupBy("account_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(fraud_flag()).alias("nf")))
    return (customers.select("customer_id", "customer_name")
            .join(accounts.select("account_id", "customer_id"), "customer_id")
            .join(per_account, "account_id")
            .groupBy("customer_name")
            .agg(F.sum("n").cast("long").alias("txn_count"),
                 F.sum("nf").cast("long").alias("fraud_count"))
            .orderBy(F.col("fraud_count").desc(), F.col("customer_name").asc()))


FRAUD_COUNT_BY_NAME_SQL = """
SELECT c.customer_name, COUNT(*) AS txn_count, COUNT(*) FILTER (WHERE l.is_fraud) AS fraud_count
FROM customers c
JOIN accounts a ON c.customer_id = a.customer_id
JOIN txns t ON a.account_id = t.account_id
LEFT JOIN fraud_labels l ON t.transaction_id = l.transaction_id
GROUP BY c.customer_name
ORDER BY fraud_count DESC, c.customer_name ASC
"""


# -------- overall_fraud_rate
def overall_fraud_rate(labels: DataFrame) -> DataFrame:
    """Share of fraud labels among all label rows, as text like '4.70%'."""
    agg = labels.agg(F.count(F.lit(1)).alias("n"), F.count_if(fraud_flag()).alias("nf"))
    return agg.select(F.lit("Overall Fraud Rate").alias("metric"),
                      F.concat(rate_pct("nf", "n", 2).cast("string"), F.lit("%")).alias("value"))


OVERALL_FRAUD_RATE_SQL = f"""
SELECT 'Overall Fraud Rate' AS metric,
  CAST({pct("COUNT(*) FILTER (WHERE is_fraud)", "COUNT(*)")} AS VARCHAR) || '%' AS value
FROM fraud_labels
"""


# -------- table_row_counts
def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored row count of each model table, named in upper case, ordered by name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name.upper()).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


TABLE_ROW_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'ACCOUNTS' AS table_name, COUNT(*) AS row_count FROM accounts
  UNION ALL SELECT 'ALERTS', COUNT(*) FROM alerts
  UNION ALL SELECT 'CUSTOMERS', COUNT(*) FROM customers
  UNION ALL SELECT 'FRAUD_LABELS', COUNT(*) FROM fraud_labels
  UNION ALL SELECT 'MERCHANTS', COUNT(*) FROM merchants
  UNION ALL SELECT 'TRANSACTIONS', COUNT(*) FROM txns
) ORDER BY table_name
"""


def rank_rows(df: DataFrame, name: str, *order) -> DataFrame:
    """Number an already bounded (top-k) result 1..n in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


DISTINCT_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM txns
"""
