"""Investigation cases: a customer's alerts that follow one another closely, reviewed as one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import ts_micros
from fraudlens.functions.model import customer_of_account, distinct_transactions
from fraudlens.functions.sequence import MICROS, materialise, previous_row, prior_totals
from fraudlens.functions.sqltext import distinct_txns_cte

CLOSED = ("Resolved", "Closed", "False_Positive")
SEVERITIES = ("low", "medium", "high", "critical")


def group_alerts_into_cases(alerts: DataFrame, accounts: DataFrame, txns: DataFrame,
                            gap_seconds: int = 86400, bucket_seconds: int = 7 * 86400) -> DataFrame:
    """One row per case. An alert more than ``gap_seconds`` after the customer's one before starts a
    new case; alerts without a customer or a time are cases of their own.

    The alert before and the number of cases begun so far are carried across time buckets, so a
    customer with very many alerts is spread over tasks.
    """
    owner = customer_of_account(accounts).withColumnRenamed("customer_id", "_owner")
    rows = materialise(alerts.join(owner, "account_id", "left").select(
        "alert_id", F.coalesce("customer_id", "_owner").alias("customer_id"), "transaction_id",
        "alert_timestamp", "severity", "status", ts_micros("alert_timestamp").alias("_m")))
    whole = F.col("customer_id").isNotNull() & F.col("_m").isNotNull()
    timed = previous_row(rows.where(whole), "customer_id", "_m", "alert_id", [], bucket_seconds)
    apart = F.col("_m") - F.col("prev.m") > F.lit(gap_seconds * MICROS)
    timed = timed.withColumn("_starts", F.coalesce(apart, F.lit(True)).cast("int")).drop("prev")
    timed = prior_totals(timed, "customer_id", "_m", "alert_id", {"_before": F.col("_starts")}, bucket_seconds)
    numbered = timed.select(*rows.columns, (F.col("_before") + F.col("_starts")).alias("_case"),
                            F.lit("").alias("_lone"))
    alone = rows.where(~whole).select("*", F.lit(0).cast("long").alias("_case"), F.col("alert_id").alias("_lone"))
    cases = materialise(numbered.unionByName(alone))
    key = ["customer_id", "_case", "_lone"]
    same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in key]
    level = F.array_position(F.array(*map(F.lit, SEVERITIES)), F.lower("severity"))
    out = cases.groupBy(*key).agg(
        F.min(F.struct("_m", "alert_id")).alias("_first"), F.min("alert_timestamp").alias("first_alert"),
        F.max("alert_timestamp").alias("last_alert"), F.count(F.lit(1)).alias("alert_count"),
        F.count_if(F.coalesce(~F.col("status").isin(*CLOSED), F.lit(True))).alias("open_count"),
        F.max(level).alias("_level"))
    amounts = (cases.where("transaction_id IS NOT NULL").select(*key, "transaction_id").distinct()
               .join(distinct_transactions(txns).select("transaction_id", "amount"), "transaction_id")
               .groupBy(*key).agg(F.sum("amount").alias("amount")))
    names = F.array(*[F.lit(s.capitalize()) for s in SEVERITIES])
    return out.alias("o").join(amounts.alias("a"), same("o", "a"), "left").select(
        F.col("_first.alert_id").alias("case_id"), "o.customer_id", "first_alert", "last_alert", "alert_count",
        "open_count", F.when(F.col("_level") > 0, F.get(names, (F.col("_level") - 1).cast("int"))).alias("severity"),
        F.coalesce("amount", F.lit(0)).cast("decimal(22,2)").alias("amount"))


ALERT_CASES_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT l.* EXCLUDE (customer_id), coalesce(l.customer_id, a.customer_id) AS customer_id
      FROM alerts l LEFT JOIN accounts a ON l.account_id = a.account_id),
s AS (SELECT *, CASE WHEN alert_timestamp - lag(alert_timestamp) OVER w <= INTERVAL 24 HOUR THEN 0 ELSE 1 END AS starts
      FROM r WHERE customer_id IS NOT NULL AND alert_timestamp IS NOT NULL
      WINDOW w AS (PARTITION BY customer_id ORDER BY alert_timestamp, alert_id)),
n AS (SELECT * EXCLUDE (starts), first_value(alert_id) OVER (PARTITION BY customer_id, k
        ORDER BY alert_timestamp, alert_id) AS case_id
      FROM (SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY alert_timestamp, alert_id) AS k FROM s)),
c AS (SELECT * EXCLUDE (k) FROM n UNION ALL BY NAME
      SELECT *, alert_id AS case_id FROM r WHERE customer_id IS NULL OR alert_timestamp IS NULL),
m AS (SELECT case_id, sum(amount) AS amount FROM (SELECT DISTINCT case_id, transaction_id FROM c)
      JOIN dt USING (transaction_id) GROUP BY case_id)
SELECT case_id, any_value(customer_id) AS customer_id, min(alert_timestamp) AS first_alert,
  max(alert_timestamp) AS last_alert, count(*) AS alert_count,
  count(*) FILTER (WHERE coalesce(status NOT IN ('Resolved', 'Closed', 'False_Positive'), true)) AS open_count,
  CASE max(CASE lower(severity) WHEN 'critical' THEN 4 WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 END)
    WHEN 4 THEN 'Critical' WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' WHEN 1 THEN 'Low' END AS severity,
  CAST(coalesce(any_value(m.amount), 0) AS DECIMAL(22,2)) AS amount
FROM c LEFT JOIN m USING (case_id) GROUP BY case_id
"""
