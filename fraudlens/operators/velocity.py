"""Velocity detection: bursts of transactions by one customer in a short span.

The window ending at transaction t holds the customer's transactions u with
t.time - span <= u.time and u not after t in (time, transaction_id) order, so
both bounds are inclusive and equal times are split by id. Windows are
computed per (customer, time bucket) with context rows copied across bucket
edges, so a very busy customer is spread over many tasks, and window sizes are
differences of running totals, so a dense window costs no more than a sparse one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import fraud_flag, ts_micros
from fraudlens.functions.model import current_labels, customer_transactions
from fraudlens.functions.sequence import (DEFAULT_BUCKET_SECONDS, materialise, window_totals,
                                          window_values)
from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte

AMOUNT_SUM = "decimal(22,2)"


def burst_windows(rows: DataFrame, key: str = "customer_id", seconds: int = 300,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  flag: str | None = None, min_count: int | None = None) -> DataFrame:
    """Per row of ``rows``: size and amount of the window ending at it, and for rows whose
    window holds at least ``min_count`` rows also its channels (and any_flag).

    ``rows`` needs transaction_id, ``key``, transaction_timestamp, amount and
    channel (and the boolean column ``flag`` when given). Sizes and amounts are
    running totals and channels are run intervals (``window_values``), so the
    cost does not depend on window density.
    """
    m = "_m"
    base = rows.withColumn(m, ts_micros("transaction_timestamp"))
    if min_count is not None:
        # Read by the window totals and by the value pass: compute it once.
        base = materialise(base)
    out = window_totals(base, [key], m, "transaction_id", seconds,
                        {"burst_amount": F.col("amount")}, bucket_seconds, "burst_count"
                        ).withColumn("burst_amount", F.col("burst_amount").cast(AMOUNT_SUM))
    if min_count is None:
        return out.drop(m)
    ends = out.where(F.col("burst_count") >= min_count)
    # One pass for both: channel values tagged "c", and a "f" mark for flagged rows.
    tagged = F.filter(F.array(F.concat(F.lit("c"), F.col("channel")),
                              *([F.when(F.col(flag), F.lit("f"))] if flag else [])),
                      lambda x: x.isNotNull())
    found = window_values(base, [key], tagged, m, "transaction_id", seconds, bucket_seconds,
                          "_vals", targets=ends)
    channels = F.transform(F.filter("_vals", lambda x: x.startswith("c")), lambda x: F.substring(x, 2, 1 << 30))
    extra = [F.array_contains("_vals", "f").alias("any_flag")] if flag else []
    return (ends.join(found, "transaction_id")
            .select("*", F.array_sort(channels).alias("channels"), *extra).drop("_vals", m))


def velocity_customers(txns: DataFrame, accounts: DataFrame, seconds: int = 300,
                       min_count: int = 4,
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Customers whose largest window holds at least ``min_count`` transactions."""
    rows = customer_transactions(txns, accounts).select(
        "transaction_id", "customer_id", "transaction_timestamp", "amount", "channel")
    w = burst_windows(rows, "customer_id", seconds, bucket_seconds)
    hit = F.col("burst_count") >= min_count
    return (w.groupBy("customer_id")
            .agg(F.max("burst_count").alias("max_in_window"),
                 F.count_if(hit).alias("windows_hit"),
                 F.min(F.when(hit, F.col("transaction_timestamp"))).alias("first_hit"))
            .where(F.col("max_in_window") >= min_count))


def velocity_alerts(txns: DataFrame, accounts: DataFrame, labels: DataFrame | None,
                    seconds: int = 300, min_count: int = 3,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per transaction ending a window of at least ``min_count`` transactions.

    With ``labels``, any_fraud tells whether a transaction of the window has a
    current label marked fraud; without, the column is left out (live use).
    """
    rows = customer_transactions(txns, accounts).select(
        "transaction_id", "customer_id", "transaction_timestamp", "amount", "channel")
    flag = None
    if labels is not None:
        lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
        rows = (rows.join(lab.select("transaction_id", "is_fraud"), "transaction_id", "left")
                .withColumn("_fraud", fraud_flag()).drop("is_fraud"))
        flag = "_fraud"
    w = burst_windows(rows, "customer_id", seconds, bucket_seconds, flag=flag, min_count=min_count)
    cols = ["transaction_id", "customer_id",
            F.col("transaction_timestamp").alias("window_end"), "burst_count",
            "burst_amount", "channels"]
    if flag:
        cols.append(F.col("any_flag").alias("any_fraud"))
    return w.select(*cols)


def _windows_sql(seconds: int) -> str:
    return f"""
r AS (SELECT t.transaction_id, a.customer_id, t.transaction_timestamp AS ts, t.amount, t.channel
      FROM dt t JOIN accounts a ON t.account_id = a.account_id WHERE a.customer_id IS NOT NULL),
w AS (SELECT x.transaction_id, x.customer_id, x.ts, COUNT(*) AS n,
        CAST(SUM(y.amount) AS DECIMAL(22,2)) AS amt,
        COALESCE(list_sort(list_distinct(list(y.channel))), []) AS ch,
        list(y.transaction_id) AS ids
      FROM r x JOIN r y ON x.customer_id = y.customer_id
        AND y.ts >= x.ts - INTERVAL {seconds} SECOND
        AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id <= x.transaction_id))
      GROUP BY x.transaction_id, x.customer_id, x.ts)"""


VELOCITY_CUSTOMERS_SQL = f"""
WITH {distinct_txns_cte()}, {_windows_sql(300)}
SELECT customer_id, MAX(n) AS max_in_window, COUNT(*) FILTER (WHERE n >= 4) AS windows_hit,
  MIN(ts) FILTER (WHERE n >= 4) AS first_hit
FROM w GROUP BY customer_id HAVING MAX(n) >= 4
"""

VELOCITY_ALERTS_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()}, {_windows_sql(300)},
f AS (SELECT transaction_id FROM cur WHERE is_fraud)
SELECT w.transaction_id, w.customer_id, w.ts AS window_end, w.n AS burst_count, w.amt AS burst_amount,
  w.ch AS channels,
  EXISTS (SELECT 1 FROM f WHERE list_contains(w.ids, f.transaction_id)) AS any_fraud
FROM w WHERE w.n >= 3
"""
