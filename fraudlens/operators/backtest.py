"""Try alert rules at several thresholds against known fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.expressions import is_night, ts_micros
from fraudlens.functions.model import current_labels, distinct_transactions, with_customer
from fraudlens.functions.scoring import GEO_SQL, LIKELIHOOD_SQL, geo_points, likelihood_points
from fraudlens.functions.sequence import (BUCKET, CONTEXT, DEFAULT_BUCKET_SECONDS, MICROS, lookback_buckets,
                                          materialise, window_totals)
from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte
from fraudlens.operators.geography import IMPOSSIBLE_TRAVEL_SQL, impossible_travel
from fraudlens.operators.rules import RuleSettings

SETTINGS = {"high_value": (1000, 2000, 5000, 10000), "velocity": (2, 3, 4, 5),
            "geographic": (900, 1800, 3600, 7200), "after_hours": (3, 4, 5, 6)}


def since_other_country(rows: DataFrame, lookback_seconds: int,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """transaction_id and ``_apart``, the microseconds since the customer's latest earlier transaction
    in another country; NULL beyond the look-back.

    That transaction is the last one before the customer's present run in one country, so a lag and
    a running value find it without comparing pairs.
    """
    located = lookback_buckets(rows.where(F.col("location_country").isNotNull()), "_m", lookback_seconds,
                               max(bucket_seconds, lookback_seconds))
    order = Window.partitionBy("customer_id", BUCKET).orderBy("_m", "transaction_id")
    left = F.when(F.lag("location_country").over(order) != F.col("location_country"), F.lag("_m").over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.col("_m") - F.last("_left", ignorenulls=True).over(so_far)
    return (located.withColumn("_left", left).withColumn("_apart", apart).where(~F.col(CONTEXT))
            .select("transaction_id", F.when(F.col("_apart") <= lookback_seconds * MICROS, F.col("_apart")).alias("_apart")))


def backtest_alert_rules(txns: DataFrame, accounts: DataFrame, labels: DataFrame,
                         choices: dict[str, tuple[int, ...]] = SETTINGS,
                         settings: RuleSettings = RuleSettings()) -> DataFrame:
    """One row per rule and setting: how many labelled transactions it flags, how many of them are
    fraud, and the amount caught. Rules see all transactions.

    What a rule compares with its threshold (amount, transactions in the window, time since another
    country, points) is measured once for each transaction and then held against every setting.
    """
    rows = materialise(with_customer(distinct_transactions(txns), accounts, "left").select(
        "transaction_id", "customer_id", "transaction_timestamp", "amount", "channel", "location_country",
        "latitude", "longitude", ts_micros("transaction_timestamp").alias("_m")))
    known = rows.where(F.col("customer_id").isNotNull())
    bursts = window_totals(known.select("transaction_id", "customer_id", "_m"), ["customer_id"], "_m",
                           "transaction_id", settings.velocity_seconds, bucket_seconds=settings.bucket_seconds)
    # Transactions that no setting can flag need no join.
    bursts = bursts.where(F.col("window_count") >= min(choices["velocity"]))
    moved = since_other_country(known.select("transaction_id", "customer_id", "location_country", "_m"),
                                max(choices["geographic"]), settings.bucket_seconds).where("_apart IS NOT NULL")
    travel = (impossible_travel(txns, accounts, bucket_seconds=settings.bucket_seconds, customer_rows=known)
              .where("flagged").select("transaction_id", F.lit(True).alias("_travel")))
    verdicts = (current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
                .where(F.col("is_fraud").isNotNull()).select("transaction_id", "is_fraud"))
    measured = (rows.join(verdicts, "transaction_id")
                .join(bursts.select("transaction_id", "window_count"), "transaction_id", "left")
                .join(moved, "transaction_id", "left").join(travel, "transaction_id", "left"))
    points = F.when(is_night("transaction_timestamp"), likelihood_points() + geo_points())
    passes = {"high_value": lambda s: F.col("amount") > s,
              "velocity": lambda s: F.col("window_count") >= s,
              "geographic": lambda s: (F.col("_apart") <= s * MICROS) | F.col("_travel"),
              "after_hours": lambda s: points >= s}
    # The empty hit counts all transactions and all fraud.
    hit = lambda rule, s: F.struct(F.lit(rule).alias("rule"), F.lit(s).alias("setting"))
    hits = F.array(hit("", 0), *[F.when(passes[rule](s), hit(rule, s)) for rule, each in choices.items() for s in each])
    counts = (measured.select("is_fraud", "amount", F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
              .groupBy("h.rule", "h.setting").agg(
                  F.count(F.lit(1)).alias("flagged"), F.count_if("is_fraud").alias("true_positives"),
                  F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("caught_amount")))
    # At most one row per setting: small enough for one task whatever the input.
    counts = materialise(counts)
    every = rows.sparkSession.createDataFrame([(r, s) for r, each in choices.items() for s in each],
                                              "rule string, setting int")
    fraud = counts.where("rule = ''").agg(F.max("true_positives").alias("_fraud"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return every.join(F.broadcast(counts), ["rule", "setting"], "left").crossJoin(F.broadcast(fraud)).select(
        "rule", "setting", zero("flagged").alias("flagged"), zero("true_positives").alias("true_positives"),
        F.try_divide(zero("true_positives").cast("double"), zero("flagged")).alias("precision"),
        F.try_divide(zero("true_positives").cast("double"), zero("_fraud")).alias("recall"),
        F.coalesce("caught_amount", F.lit(0)).cast("decimal(22,2)").alias("caught_amount"))


BACKTEST_SQL = f"""
WITH it AS ({IMPOSSIBLE_TRAVEL_SQL}), {distinct_txns_cte()}, {latest_label_cte()},
r AS (SELECT t.*, a.customer_id FROM dt t LEFT JOIN accounts a ON t.account_id = a.account_id),
v AS (SELECT x.transaction_id, count(*) FILTER (WHERE y.transaction_timestamp >= x.transaction_timestamp - INTERVAL 300 SECOND) AS n,
        min(x.transaction_timestamp - y.transaction_timestamp)
          FILTER (WHERE y.location_country <> x.location_country) AS apart
      FROM r x JOIN r y ON x.customer_id = y.customer_id AND (y.transaction_timestamp, y.transaction_id)
        <= (x.transaction_timestamp, x.transaction_id) GROUP BY ALL),
m AS (SELECT r.*, cur.is_fraud, v.n, v.apart, coalesce(it.flagged, false) AS travel, {LIKELIHOOD_SQL} + {GEO_SQL} AS points,
        hour(transaction_timestamp) >= 22 OR hour(transaction_timestamp) < 6 AS night
      FROM r JOIN cur USING (transaction_id) LEFT JOIN v USING (transaction_id) LEFT JOIN it USING (transaction_id)
      WHERE cur.is_fraud IS NOT NULL),
s AS (SELECT * FROM (VALUES ('high_value', [1000, 2000, 5000, 10000]), ('velocity', [2, 3, 4, 5]),
        ('geographic', [900, 1800, 3600, 7200]), ('after_hours', [3, 4, 5, 6])) AS t(rule, each)),
e AS (SELECT rule, unnest(each) AS setting FROM s),
h AS (SELECT e.rule, e.setting, m.is_fraud, m.amount FROM e JOIN m ON CASE rule
        WHEN 'high_value' THEN amount > setting WHEN 'velocity' THEN n >= setting
        WHEN 'geographic' THEN travel OR apart <= to_seconds(setting) ELSE night AND points >= setting END)
SELECT rule, setting, count(is_fraud) AS flagged, count(*) FILTER (WHERE is_fraud) AS true_positives,
  count(*) FILTER (WHERE is_fraud) / nullif(count(is_fraud), 0) AS precision,
  count(*) FILTER (WHERE is_fraud) / nullif((SELECT count(*) FROM m WHERE is_fraud), 0) AS recall,
  CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(22,2)) AS caught_amount
FROM e LEFT JOIN h USING (rule, setting) GROUP BY rule, setting
"""
