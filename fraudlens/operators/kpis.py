"""Headline KPIs and fraud analyses.

KPIs count each transaction once (replays removed) and use each
transaction's current label: its latest label row, ties to the greatest
label_id. Unlabelled transactions count as not fraud. Per-merchant and
per-customer measures are aggregated before they meet their parent table, so
hot keys are combined map-side; single-row totals meet their detail rows
through a one-row broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.expressions import fraud_flag, mean_half_up, rate_pct, ts_micros
from fraudlens.functions.model import (current_labels, customer_of_account,
                                       distinct_transactions)
from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte, pct
from fraudlens.operators.reports import AMOUNT_SUM, transaction_summary

AS_OF = "2024-04-01 00:00:00"


def ntz(value) -> Column:
    """A zone-less timestamp literal from text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def _labelled(txns: DataFrame, labels: DataFrame, how: str = "left") -> DataFrame:
    """Distinct transactions with their current label's is_fraud (and fraud_type)."""
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud", "fraud_type"))
    return distinct_transactions(txns).join(
        lab.select("transaction_id", "is_fraud", "fraud_type"), "transaction_id", how)


# -------- fraud_kpis
def fraud_kpis(txns: DataFrame, labels: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fraud rate, total fraud amount and number of affected customers."""
    rows = (_labelled(txns.select("transaction_id", "account_id", "amount"), labels)
            .join(customer_of_account(accounts), "account_id", "left"))
    agg = rows.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(fraud_flag()).alias("fraud_transactions"),
        F.coalesce(F.sum(F.when(fraud_flag(), F.col("amount"))), F.lit(0))
        .cast(AMOUNT_SUM).alias("total_fraud_amount"),
        F.count_distinct(F.when(fraud_flag(), F.col("customer_id"))).alias("affected_customers"))
    return agg.select("total_transactions", "fraud_transactions",
                      rate_pct("fraud_transactions", "total_transactions").alias("fraud_rate_pct"),
                      "total_fraud_amount", "affected_customers")


FRAUD_KPIS_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()}
SELECT COUNT(*) AS total_transactions,
  COUNT(*) FILTER (WHERE cur.is_fraud) AS fraud_transactions,
  {pct("COUNT(*) FILTER (WHERE cur.is_fraud)", "COUNT(*)")} AS fraud_rate_pct,
  CAST(COALESCE(SUM(t.amount) FILTER (WHERE cur.is_fraud), 0) AS DECIMAL(22,2)) AS total_fraud_amount,
  COUNT(DISTINCT a.customer_id) FILTER (WHERE cur.is_fraud) AS affected_customers
FROM dt t LEFT JOIN cur ON t.transaction_id = cur.transaction_id
LEFT JOIN accounts a ON t.account_id = a.account_id
"""


# -------- average_transaction_value
def average_transaction_value(txns: DataFrame) -> DataFrame:
    """Total amount over the number of (distinct) transactions; nothing is netted."""
    agg = distinct_transactions(txns.select("transaction_id", "amount")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(AMOUNT_SUM).alias("total_amount"))
    return agg.select("transaction_count", "total_amount",
                      mean_half_up("total_amount", "transaction_count", 2, 2, 16)
                      .alias("average_transaction_value"))


AVERAGE_TRANSACTION_VALUE_SQL = f"""
WITH {distinct_txns_cte()}
SELECT COUNT(*) AS transaction_count, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount,
  CAST(CAST((2 * CAST(SUM(amount) * 100 AS HUGEINT) + COUNT(*)) // (2 * NULLIF(COUNT(*), 0))
       AS DECIMAL(38,0)) * 0.01 AS DECIMAL(16,2)) AS average_transaction_value
FROM dt
"""


# -------- alert_resolution_rate
def alert_resolution_rate(alerts: DataFrame, statuses=("Resolved",)) -> DataFrame:
    """Alerts in a resolved status (exact match) as a percentage of all alert rows."""
    agg = alerts.agg(F.count(F.lit(1)).alias("total_alerts"),
                     F.count_if(F.col("status").isin(*statuses)).alias("resolved_alerts"))
    return agg.select("total_alerts", "resolved_alerts",
                      rate_pct("resolved_alerts", "total_alerts").alias("resolution_rate_pct"))


ALERT_RESOLUTION_RATE_SQL = f"""
SELECT COUNT(*) AS total_alerts, COUNT(*) FILTER (WHERE status = 'Resolved') AS resolved_alerts,
  {pct("COUNT(*) FILTER (WHERE status = 'Resolved')", "COUNT(*)")} AS resolution_rate_pct
FROM alerts
"""


# -------- high_risk_ratio
def high_risk_ratio(customers: DataFrame, above: float = 70) -> DataFrame:
    """Fraction (not percentage) of customers whose risk score is strictly above ``above``."""
    agg = customers.agg(F.count(F.lit(1)).alias("total_customers"),
                        F.count_if(F.col("risk_score") > F.lit(above)).alias("high_risk_customers"))
    return agg.select("total_customers", "high_risk_customers",
                      F.try_divide(F.col("high_risk_customers").cast("double"),
                                   F.nullif(F.col("total_customers"), F.lit(0)).cast("double"))
                      .alias("high_risk_ratio"))


HIGH_RISK_RATIO_SQL = """
SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE risk_score > 70) AS high_risk_customers,
  CAST(COUNT(*) FILTER (WHERE risk_score > 70) AS DOUBLE) / NULLIF(COUNT(*), 0) AS high_risk_ratio
FROM customers
"""


# -------- detection_precision
def detection_precision(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """True positives over alerted, labelled transactions (each transaction once)."""
    alerted = (alerts.where(F.col("transaction_id").isNotNull())
               .select("transaction_id").distinct())
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
    rows = lab.join(alerted, "transaction_id", "left_semi")
    agg = rows.agg(F.count(F.lit(1)).alias("alerted_labelled"),
                   F.count_if(fraud_flag()).alias("true_positives"))
    return agg.select(
        "alerted_labelled", "true_positives",
        (F.col("alerted_labelled") - F.col("true_positives")).alias("false_positives"),
        (F.col("true_positives").cast("double")
         / F.nullif(F.col("alerted_labelled"), F.lit(0)).cast("double")).alias("precision"))


DETECTION_PRECISION_SQL = f"""
WITH {latest_label_cte()},
al AS (SELECT DISTINCT transaction_id FROM alerts WHERE transaction_id IS NOT NULL),
pos AS (SELECT cur.* FROM cur JOIN al ON cur.transaction_id = al.transaction_id)
SELECT COUNT(*) AS alerted_labelled, COUNT(*) FILTER (WHERE is_fraud) AS true_positives,
  COUNT(*) - COUNT(*) FILTER (WHERE is_fraud) AS false_positives,
  CAST(COUNT(*) FILTER (WHERE is_fraud) AS DOUBLE) / NULLIF(COUNT(*), 0) AS precision
FROM pos
"""


# -------- top_merchants_by_volume
def top_merchants_by_volume(merchants: DataFrame, txns: DataFrame, k: int = 10) -> DataFrame:
    """The k merchants with the largest amount of (distinct) transactions."""
    per_merchant = (distinct_transactions(txns.select("transaction_id", "merchant_id", "amount"))
                    .where(F.col("merchant_id").isNotNull())
                    .groupBy("merchant_id")
                    .agg(F.sum("amount").cast(AMOUNT_SUM).alias("total_volume"),
                         F.count(F.lit(1)).alias("transaction_count")))
    top = (per_merchant.join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
           .orderBy(F.col("total_volume").desc(), F.col("merchant_id").asc()).limit(k))
    order = [F.col("total_volume").desc(), F.col("merchant_id").asc()]
    return (top.withColumn("volume_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("volume_rank", "merchant_id", "merchant_name", "total_volume",
                    "transaction_count")
            .orderBy("volume_rank"))


TOP_MERCHANTS_BY_VOLUME_SQL = f"""
WITH {distinct_txns_cte()},
pm AS (SELECT m.merchant_id, m.merchant_name, CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_volume,
         COUNT(*) AS transaction_count
       FROM dt t JOIN merchants m ON t.merchant_id = m.merchant_id
       GROUP BY m.merchant_id, m.merchant_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_volume DESC, merchant_id) AS INTEGER) AS volume_rank,
  merchant_id, merchant_name, total_volume, transaction_count
FROM pm ORDER BY volume_rank LIMIT 10
"""


# -------- repeatedly_flagged_customers
def repeatedly_flagged_customers(txns: DataFrame, accounts: DataFrame, labels: DataFrame,
                                 as_of=AS_OF, days: int = 30, above: int = 5) -> DataFrame:
    """Customers with more than ``above`` fraud-labelled transactions in (as_of - days, as_of]."""
    end = ntz(as_of)
    recent = txns.where((F.col("transaction_timestamp") > end - F.expr(f"INTERVAL {days} DAYS"))
                        & (F.col("transaction_timestamp") <= end))
    rows = (_labelled(recent.select("transaction_id", "account_id", "transaction_timestamp"),
                      labels, "inner")
            .where(fraud_flag())
            .join(customer_of_account(accounts), "account_id")
            .where(F.col("customer_id").isNotNull()))
    return (rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("flagged_count"))
            .where(F.col("flagged_count") > above))


REPEATEDLY_FLAGGED_CUSTOMERS_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()}
SELECT a.customer_id, COUNT(*) AS flagged_count
FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id
JOIN accounts a ON t.account_id = a.account_id
WHERE cur.is_fraud AND a.customer_id IS NOT NULL
  AND t.transaction_timestamp > TIMESTAMP '2024-04-01 00:00:00' - INTERVAL 30 DAY
  AND t.transaction_timestamp <= TIMESTAMP '2024-04-01 00:00:00'
GROUP BY a.customer_id HAVING COUNT(*) > 5
"""


# -------- average_amount_by_category
def average_amount_by_category(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Mean amount of (distinct) transactions per merchant category as stored."""
    per_merchant = (distinct_transactions(txns.select("transaction_id", "merchant_id", "amount"))
                    .groupBy("merchant_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    per_category = (per_merchant.join(merchants.select("merchant_id", "category"), "merchant_id")
                    .groupBy("category")
                    .agg(F.sum("n").cast("long").alias("transaction_count"),
                         F.sum("s").alias("s")))
    return (per_category.select("category", "transaction_count",
                                mean_half_up("s", "transaction_count", 2, 2, 16).alias("avg_amount"))
            .orderBy(F.col("avg_amount").desc(), F.col("category").asc_nulls_last()))


AVERAGE_AMOUNT_BY_CATEGORY_SQL = f"""
WITH {distinct_txns_cte()}
SELECT m.category, COUNT(*) AS transaction_count,
  CAST(CAST((2 * CAST(SUM(t.amount) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*))
       AS DECIMAL(38,0)) * 0.01 AS DECIMAL(16,2)) AS avg_amount
FROM dt t JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY m.category ORDER BY avg_amount DESC, m.category ASC NULLS LAST
"""


# -------- value_text
def value_text(c: Column, dtype: T.DataType) -> Column:
    """A column value as text: plain decimals, 'yyyy-MM-dd HH:mm:ss[.ffffff]', 'yyyy-MM-dd'."""
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        frac = F.pmod(ts_micros(c.cast("timestamp_ntz")), F.lit(1_000_000))
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        return F.when(c.isNull(), None).when(
            frac == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def profile_table(df: DataFrame) -> DataFrame:
    """Describe a table column by column: nulls, distinct values, minimum and maximum.

    Null counts and typed minima/maxima come from one partial aggregate; the
    distinct counts from one shuffle of (column, value) pairs that each map task
    has already de-duplicated.
    """
    fields = df.schema.fields
    stats = df.agg(F.count(F.lit(1)).alias("_rows"), *[
        e for i, f in enumerate(fields) for e in (
            F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"),
            F.min(F.col(f.name)).alias(f"_lo{i}"),
            F.max(F.col(f.name)).alias(f"_hi{i}"))])
    per_column = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
                 F.col(f"_n{i}").alias("null_count"),
                 value_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
                 value_text(F.col(f"_hi{i}"), f.dataType).alias("max_value"))
        for i, f in enumerate(fields)]))
    described = stats.select("_rows", per_column.alias("c")).select(
        "c.column_name", F.col("c.ordinal").cast("int").alias("ordinal"),
        F.col("_rows").alias("row_count"), "c.null_count", "c.min_value", "c.max_value")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), value_text(F.col(f.name), f.dataType).alias("v"))
        for i, f in enumerate(fields)])).alias("p")).select("p.ordinal", "p.v")
    distinct = (pairs.where(F.col("v").isNotNull()).distinct()
                .groupBy("ordinal").agg(F.count(F.lit(1)).alias("distinct_count")))
    return (described.join(distinct, "ordinal", "left")
            .select("column_name", "ordinal", "row_count", "null_count",
                    F.coalesce(F.col("distinct_count"), F.lit(0)).alias("distinct_count"),
                    "min_value", "max_value")
            .orderBy("ordinal"))


# -------- _labelled_known
def _labelled_known(txns: DataFrame, labels: DataFrame) -> DataFrame:
    return _labelled(txns, labels, "inner")


def amount_fraud_correlation(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Pearson correlation between amount and the 0/1 fraud label.

    Built from exact decimal sums, so it is NULL (not an error) for fewer than
    two rows or a constant variable.
    """
    rows = (_labelled_known(txns.select("transaction_id", "amount"), labels)
            .where(F.col("is_fraud").isNotNull()))
    a = F.col("amount")
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(a).alias("sx"),
                   F.sum(a * a).alias("sxx"),
                   F.count_if(F.col("is_fraud")).alias("sy"),
                   F.sum(F.when(F.col("is_fraud"), a).otherwise(F.lit(0))).alias("sxy"))
    n = F.col("n").cast("decimal(20,0)")
    sy = F.col("sy").cast("decimal(20,0)")
    num = n * F.col("sxy") - F.col("sx") * sy
    varx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    vary = n * sy - sy * sy
    corr = num.cast("double") / F.sqrt(varx.cast("double") * vary.cast("double"))
    ok = (F.col("n") >= 2) & (varx > 0) & (vary > 0)
    return agg.select("n", F.when(ok, corr).alias("correlation"))


AMOUNT_FRAUD_CORRELATION_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()},
r AS (SELECT CAST(t.amount AS DOUBLE) AS x, CASE WHEN cur.is_fraud THEN 1.0 ELSE 0.0 END AS y
      FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id WHERE cur.is_fraud IS NOT NULL)
SELECT COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM r
"""


BANDS = ((1, "<1000", None, 1000), (2, "1000-2000", 1000, 2000), (3, "2000-5000", 2000, 5000),
         (4, "5000-10000", 5000, 10000), (5, ">=10000", 10000, None))


def amount_band_fraud_rates(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Fraud rate per amount band cut at 1,000, 2,000, 5,000 and 10,000 (lower bound inclusive)."""
    a = F.col("amount")
    order = F.when(a < 1000, 1).when(a < 2000, 2).when(a < 5000, 3).when(a < 10000, 4).otherwise(5)
    name = F.element_at(F.array(*[F.lit(b[1]) for b in BANDS]), order)
    rows = _labelled_known(txns.select("transaction_id", "amount"), labels)
    return (rows.groupBy(order.cast("int").alias("band_order"), name.alias("band"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(fraud_flag()).alias("fraud_count"))
            .withColumn("fraud_rate_pct", rate_pct("fraud_count", "transactions"))
            .orderBy("band_order"))


AMOUNT_BAND_FRAUD_RATES_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()},
r AS (SELECT CASE WHEN t.amount < 1000 THEN 1 WHEN t.amount < 2000 THEN 2 WHEN t.amount < 5000 THEN 3
                  WHEN t.amount < 10000 THEN 4 ELSE 5 END AS band_order, cur.is_fraud
      FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id)
SELECT CAST(band_order AS INTEGER) AS band_order,
  ['<1000', '1000-2000', '2000-5000', '5000-10000', '>=10000'][band_order] AS band,
  COUNT(*) AS transactions, COUNT(*) FILTER (WHERE is_fraud) AS fraud_count,
  {pct("COUNT(*) FILTER (WHERE is_fraud)", "COUNT(*)")} AS fraud_rate_pct
FROM r GROUP BY band_order ORDER BY band_order
"""


# -------- fraud_rate_month_over_month
def fraud_rate_month_over_month(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Each month's fraud rate next to the previous calendar month's (gaps are not bridged)."""
    rows = _labelled_known(txns.select("transaction_id", "transaction_timestamp"), labels)
    monthly = (rows.groupBy(F.trunc(F.to_date("transaction_timestamp"), "MM").alias("m"))
               .agg(F.count(F.lit(1)).alias("total_transactions"),
                    F.count_if(fraud_flag()).alias("fraud_count"))
               .withColumn("fraud_rate_pct", rate_pct("fraud_count", "total_transactions")))
    prev = monthly.select(F.add_months("m", 1).alias("m"),
                          F.col("fraud_rate_pct").alias("prev_fraud_rate_pct"))
    return (monthly.join(prev, "m", "left")
            .select(F.col("m").cast("timestamp_ntz").alias("month"), "total_transactions",
                    "fraud_count", "fraud_rate_pct", "prev_fraud_rate_pct",
                    (F.col("fraud_rate_pct") - F.col("prev_fraud_rate_pct"))
                    .cast("decimal(11,2)").alias("change_pct_points"))
            .orderBy(F.col("month").desc()))


FRAUD_RATE_MONTH_OVER_MONTH_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()},
mo AS (SELECT CAST(date_trunc('month', t.transaction_timestamp) AS DATE) AS m, COUNT(*) AS total_transactions,
         COUNT(*) FILTER (WHERE cur.is_fraud) AS fraud_count,
         {pct("COUNT(*) FILTER (WHERE cur.is_fraud)", "COUNT(*)")} AS fraud_rate_pct
       FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id GROUP BY 1)
SELECT CAST(a.m AS TIMESTAMP) AS month, a.total_transactions, a.fraud_count, a.fraud_rate_pct,
  b.fraud_rate_pct AS prev_fraud_rate_pct,
  CAST(a.fraud_rate_pct - b.fraud_rate_pct AS DECIMAL(11,2)) AS change_pct_points
FROM mo a LEFT JOIN mo b ON b.m = CAST(a.m - INTERVAL 1 MONTH AS DATE)
ORDER BY month DESC
"""


# -------- customer_risk_report
def customer_risk_report(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                         labels: DataFrame, alerts: DataFrame, k: int = 100) -> DataFrame:
    """The k riskiest customers with their summary figures and alert counts."""
    order = [F.col("risk_score").desc_nulls_last(), F.col("customer_id").asc()]
    top = customers.orderBy(*order).limit(k)
    ids = F.broadcast(top.select("customer_id"))  # k rows
    own = accounts.join(ids, "customer_id", "left_semi")
    summary = transaction_summary(top, own, txns.join(own.select("account_id"), "account_id", "left_semi"),
                                  labels)
    alert_counts = (alerts.join(ids, "customer_id", "left_semi")
                    .groupBy("customer_id").agg(F.count_distinct("alert_id").alias("alert_count")))
    out = (summary.withColumnRenamed("customer_risk_score", "risk_score")
           .join(alert_counts, "customer_id", "left")
           .withColumn("alert_count", F.coalesce(F.col("alert_count"), F.lit(0)).cast("long"))
           .withColumn("risk_rank", F.row_number().over(Window.orderBy(*order)).cast("int")))
    return out.select("risk_rank", "customer_id", "customer_name", "customer_segment", "risk_score",
                      "total_transactions", "total_amount", "fraud_count", "fraud_amount",
                      "fraud_rate_pct", "alert_count").orderBy("risk_rank")


# -------- segment_exposure
def segment_exposure(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                     labels: DataFrame) -> DataFrame:
    """Customer segments ranked by fraud amount, with fraud measures and mean risk score."""
    s = transaction_summary(customers, accounts, txns, labels)
    seg = s.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("customer_risk_score").alias("_rs"), F.count("customer_risk_score").alias("_rn"),
        F.sum("total_transactions").cast("long").alias("total_transactions"),
        F.sum("total_amount").cast(AMOUNT_SUM).alias("total_amount"),
        F.sum("fraud_count").cast("long").alias("fraud_count"),
        F.sum("fraud_amount").cast(AMOUNT_SUM).alias("fraud_amount"))
    order = [F.col("fraud_amount").desc(), F.col("customer_segment").asc_nulls_last()]
    return (seg.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("exposure_rank"),
        "customer_segment", "customers",
        mean_half_up("_rs", "_rn", 2, 2, 10).alias("avg_risk_score"),
        "total_transactions", "total_amount", "fraud_count", "fraud_amount",
        rate_pct("fraud_count", "total_transactions").alias("fraud_rate_pct"))
        .orderBy("exposure_rank"))


# -------- outlier_merchants
def outlier_merchants(merchants: DataFrame, txns: DataFrame, labels: DataFrame,
                      min_txns: int = 20, z: float = 2.0) -> DataFrame:
    """Merchants whose fraud rate is far above the overall rate (one-proportion z-score)."""
    rows = _labelled_known(txns.select("transaction_id", "merchant_id"), labels)
    per_merchant = (rows.groupBy("merchant_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.count_if(fraud_flag()).alias("fraud_count"))
                    .join(merchants.select("merchant_id"), "merchant_id", "left_semi"))
    overall = per_merchant.agg((F.sum("fraud_count") / F.sum("n")).cast("double").alias("p"))
    rate = F.col("fraud_count").cast("double") / F.col("n").cast("double")
    p = F.col("p")
    zs = (rate - p) / F.sqrt(p * (F.lit(1.0) - p) / F.col("n").cast("double"))
    scored = (per_merchant.crossJoin(F.broadcast(overall))
              .where((p > 0) & (p < 1) & (F.col("n") >= min_txns))
              .select("merchant_id", "n", "fraud_count", rate.alias("fraud_rate"),
                      zs.alias("z_score"))
              .where(F.col("z_score") > z))
    return (scored.join(merchants.select("merchant_id", "merchant_name", "category", "risk_rating",
                                         "is_verified"), "merchant_id")
            .select("merchant_id", "merchant_name", "category", "risk_rating", "is_verified",
                    "n", "fraud_count", "fraud_rate", "z_score"))


OUTLIER_MERCHANTS_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()},
r AS (SELECT t.merchant_id, cur.is_fraud FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id
      WHERE t.merchant_id IN (SELECT merchant_id FROM merchants)),
pm AS (SELECT merchant_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_fraud) AS fraud_count
       FROM r GROUP BY merchant_id),
tot AS (SELECT CAST(SUM(fraud_count) AS DOUBLE) / SUM(n) AS p FROM pm),
sc AS (SELECT pm.*, CAST(fraud_count AS DOUBLE) / n AS fraud_rate,
         (CAST(fraud_count AS DOUBLE) / n - p) / sqrt(p * (1 - p) / n) AS z_score
       FROM pm, tot WHERE p > 0 AND p < 1 AND n >= 20)
SELECT m.merchant_id, m.merchant_name, m.category, m.risk_rating, m.is_verified,
  sc.n, sc.fraud_count, sc.fraud_rate, sc.z_score
FROM sc JOIN merchants m ON sc.merchant_id = m.merchant_id WHERE sc.z_score > 2
"""


# -------- recent_alerts
def recent_alerts(alerts: DataFrame, txns: DataFrame, customers: DataFrame,
                  k: int = 50) -> DataFrame:
    """The k newest alerts with their transaction's amount, channel and country and the
    customer's name. Only the k chosen alerts are joined (a broadcast of at most k keys)."""
    order = [F.col("alert_timestamp").desc_nulls_last(), F.col("alert_id").desc()]
    top = alerts.orderBy(*order).limit(k).select(
        "alert_id", "alert_timestamp", "alert_type", "severity", "status", "risk_score",
        "transaction_id", "customer_id")
    keys = F.broadcast(top.select("transaction_id").where(F.col("transaction_id").isNotNull()))
    tx = (txns.select("transaction_id", "amount", "channel", "location_country")
          .join(keys, "transaction_id", "left_semi").dropDuplicates(["transaction_id"]))
    ckeys = F.broadcast(top.select("customer_id").where(F.col("customer_id").isNotNull()))
    cust = (customers.select("customer_id", "customer_name")
            .join(ckeys, "customer_id", "left_semi").dropDuplicates(["customer_id"]))
    return (top.join(tx, "transaction_id", "left").join(cust, "customer_id", "left")
            .select("alert_id", "alert_timestamp", "alert_type", "severity", "status",
                    "risk_score", "transaction_id", "amount", "channel", "location_country",
                    "customer_id", "customer_name")
            .orderBy(*order))


RECENT_ALERTS_SQL = """
WITH top AS (SELECT * FROM alerts ORDER BY alert_timestamp DESC NULLS LAST, alert_id DESC LIMIT 50),
tx AS (SELECT DISTINCT transaction_id, amount, channel, location_country FROM txns)
SELECT a.alert_id, a.alert_timestamp, a.alert_type, a.severity, a.status, a.risk_score,
  a.transaction_id, tx.amount, tx.channel, tx.location_country, a.customer_id, c.customer_name
FROM top a LEFT JOIN tx ON a.transaction_id = tx.transaction_id
LEFT JOIN customers c ON a.customer_id = c.customer_id
ORDER BY a.alert_timestamp DESC NULLS LAST, a.alert_id DESC
"""


# -------- fraud_pattern_breakdown
def fraud_pattern_breakdown(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Count and amount of fraud transactions per fraud_type as stored."""
    rows = _labelled_known(txns.select("transaction_id", "amount"), labels).where(fraud_flag())
    return (rows.groupBy("fraud_type")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.sum("amount").cast(AMOUNT_SUM).alias("total_amount"))
            .orderBy(F.col("transaction_count").desc(), F.col("fraud_type").asc()))


FRAUD_PATTERN_BREAKDOWN_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()}
SELECT cur.fraud_type, COUNT(*) AS transaction_count, CAST(SUM(t.amount) AS DECIMAL(22,2)) AS total_amount
FROM dt t JOIN cur ON t.transaction_id = cur.transaction_id WHERE cur.is_fraud
GROUP BY cur.fraud_type ORDER BY transaction_count DESC, cur.fraud_type ASC NULLS FIRST
"""


# -------- access_summary
def access_summary(access_log: DataFrame) -> DataFrame:
    """Per object read: reads, distinct users, rows read, the top reader, first and last read.

    Reads are first counted per (object, user), so dominant service users are
    combined map-side; the top user is the largest count, ties to the smallest name.
    """
    key = F.upper(F.trim(F.col("object_name"))).alias("object_key")
    per_user = access_log.groupBy(key, F.col("user_name")).agg(
        F.count(F.lit(1)).alias("c"), F.sum("rows_read").alias("r"),
        F.min("access_ts").alias("lo"), F.max("access_ts").alias("hi"))
    return (per_user.groupBy("object_key").agg(
        F.sum("c").cast("long").alias("read_count"),
        F.count("user_name").alias("distinct_users"),
        F.sum("r").cast("long").alias("rows_read"),
        F.min(F.struct((-F.col("c")).alias("nc"), F.col("user_name"))).alias("_top"),
        F.min("lo").alias("first_read"), F.max("hi").alias("last_read"))
        .select("object_key", "read_count", "distinct_users", "rows_read",
                F.col("_top.user_name").alias("top_user"), "first_read", "last_read")
        .orderBy(F.col("read_count").desc(), F.col("object_key").asc()))


ACCESS_SUMMARY_SQL = """
WITH pu AS (SELECT upper(trim(object_name)) AS object_key, user_name, COUNT(*) AS c
            FROM access_log GROUP BY 1, 2),
top AS (SELECT object_key, user_name AS top_user FROM (
          SELECT *, ROW_NUMBER() OVER (PARTITION BY object_key ORDER BY c DESC, user_name) AS rn FROM pu)
        WHERE rn = 1)
SELECT upper(trim(l.object_name)) AS object_key, COUNT(*) AS read_count,
  COUNT(DISTINCT l.user_name) AS distinct_users, CAST(SUM(l.rows_read) AS BIGINT) AS rows_read,
  any_value(top.top_user) AS top_user, MIN(l.access_ts) AS first_read, MAX(l.access_ts) AS last_read
FROM access_log l JOIN top ON upper(trim(l.object_name)) = top.object_key
GROUP BY 1 ORDER BY read_count DESC, object_key ASC
"""


def _summary_cte() -> str:
    from fraudlens.operators.reports import TRANSACTION_SUMMARY_SQL
    return f"ts AS ({TRANSACTION_SUMMARY_SQL})"


CUSTOMER_RISK_REPORT_SQL = f"""
WITH {_summary_cte()},
ac AS (SELECT customer_id, COUNT(DISTINCT alert_id) AS n FROM alerts WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ts.customer_risk_score DESC NULLS LAST, ts.customer_id) AS INTEGER) AS risk_rank,
  ts.customer_id, ts.customer_name, ts.customer_segment, ts.customer_risk_score AS risk_score,
  ts.total_transactions, ts.total_amount, ts.fraud_count, ts.fraud_amount, ts.fraud_rate_pct,
  COALESCE(ac.n, 0) AS alert_count
FROM ts LEFT JOIN ac ON ts.customer_id = ac.customer_id
ORDER BY risk_rank LIMIT 100
"""

SEGMENT_EXPOSURE_SQL = f"""
WITH {_summary_cte()},
seg AS (SELECT customer_segment, COUNT(*) AS customers,
          SUM(customer_risk_score) AS rs, COUNT(customer_risk_score) AS rn,
          CAST(SUM(total_transactions) AS BIGINT) AS total_transactions,
          CAST(SUM(total_amount) AS DECIMAL(22,2)) AS total_amount,
          CAST(SUM(fraud_count) AS BIGINT) AS fraud_count,
          CAST(SUM(fraud_amount) AS DECIMAL(22,2)) AS fraud_amount
        FROM ts GROUP BY customer_segment)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY fraud_amount DESC, customer_segment ASC NULLS LAST) AS INTEGER)
    AS exposure_rank,
  customer_segment, customers,
  CAST(CAST((2 * CAST(rs * 100 AS HUGEINT) + rn) // (2 * NULLIF(rn, 0)) AS DECIMAL(38,0)) * 0.01
       AS DECIMAL(10,2)) AS avg_risk_score,
  total_transactions, total_amount, fraud_count, fraud_amount,
  {pct("fraud_count", "total_transactions")} AS fraud_rate_pct
FROM seg ORDER BY exposure_rank
"""
