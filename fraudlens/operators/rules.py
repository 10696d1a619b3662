"""The four adjustable alert rules and their scoring.

Rules, in the order they are scored:

* high_value   - amount above 5,000;
* velocity     - at least 3 of the customer's transactions within 300 seconds,
                 counting itself;
* geographic   - an earlier transaction of the customer within 3,600 seconds in
                 another (non-NULL) country, or impossible travel;
* after_hours  - at night (22:00 up to 06:00) with likelihood + geo points >= 5.

Velocity and geographic need the transaction's customer (from accounts).
Window counts are running-total differences over (customer, time bucket)
partitions, so their cost does not depend on how dense a window is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import is_night, ts_micros
from fraudlens.functions.model import distinct_transactions, with_customer
from fraudlens.functions.scoring import GEO_SQL, LIKELIHOOD_SQL, geo_points, likelihood_points
from fraudlens.functions.sequence import DEFAULT_BUCKET_SECONDS, materialise, window_totals
from fraudlens.functions.sqltext import distinct_txns_cte
from fraudlens.operators.geography import IMPOSSIBLE_TRAVEL_SQL, hop_flags, impossible_travel

RULE_SCORES = {"geographic": 90, "high_value": 85, "velocity": 80, "after_hours": 65}
RULE_NAMES = sorted(RULE_SCORES)


@dataclass(frozen=True)
class RuleSettings:
    """Adjustable thresholds of the four rules."""

    high_value_amount: float = 5000
    velocity_seconds: int = 300
    velocity_count: int = 3
    geo_seconds: int = 3600
    after_hours_points: int = 5
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS


def rule_flags(txns: DataFrame, accounts: DataFrame,
               settings: RuleSettings = RuleSettings(), rows: DataFrame | None = None,
               moves: DataFrame | None = None) -> DataFrame:
    """One row per distinct transaction with a boolean column per rule.

    ``rows`` may supply the stored distinct transactions with their customer and time (``_m``)
    already attached. ``moves`` may supply country_hop and impossible_travel of the transactions
    that have either, as ``geo_risk_score`` finds them.
    """
    if rows is None:
        # Every rule reads these rows; compute them once.
        rows = materialise(with_customer(distinct_transactions(txns), accounts, "left").select(
            "transaction_id", "account_id", "customer_id", "transaction_timestamp", "amount",
            "channel", "location_country", "latitude", "longitude",
            ts_micros("transaction_timestamp").alias("_m")))
    known = (rows.where(F.col("customer_id").isNotNull())
             .select("transaction_id", "customer_id", "location_country", "_m"))
    velocity = window_totals(known.select("transaction_id", "customer_id", "_m"), ["customer_id"],
                             "_m", "transaction_id", settings.velocity_seconds,
                             bucket_seconds=settings.bucket_seconds)
    # Only transactions that hit a rule are joined back; all others get false.
    windowed = velocity.where(F.col("window_count") >= settings.velocity_count).select(
        "transaction_id", F.lit(True).alias("_vel"))
    if moves is None:
        hops = hop_flags(known, settings.geo_seconds, settings.bucket_seconds)
        windowed = windowed.join(hops.where("country_hop").select("transaction_id", F.lit(True).alias("_hop")),
                                 "transaction_id", "full")
        travel = (impossible_travel(txns, accounts, bucket_seconds=settings.bucket_seconds,
                                    customer_rows=rows.where(F.col("customer_id").isNotNull()))
                  .where(F.col("flagged")).select("transaction_id", F.lit(True).alias("_it")))
    else:
        travel = moves.select("transaction_id", F.col("country_hop").alias("_hop"),
                              F.col("impossible_travel").alias("_it"))
    out = rows.join(windowed, "transaction_id", "left").join(travel, "transaction_id", "left")
    points = likelihood_points() + geo_points()
    return out.select(
        "transaction_id", "account_id", "customer_id", "transaction_timestamp", "amount",
        (F.col("amount") > F.lit(settings.high_value_amount)).alias("high_value"),
        F.coalesce(F.col("_vel"), F.lit(False)).alias("velocity"),
        (F.coalesce(F.col("_hop"), F.lit(False)) | F.coalesce(F.col("_it"), F.lit(False)))
        .alias("geographic"),
        (is_night("transaction_timestamp") & (points >= settings.after_hours_points))
        .alias("after_hours"))


def _hits():
    return F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULE_NAMES]),
                    lambda x: x.isNotNull())


def evaluate_rules(txns: DataFrame, accounts: DataFrame,
                   settings: RuleSettings = RuleSettings()) -> DataFrame:
    """One row per transaction and rule it hits."""
    flags = rule_flags(txns, accounts, settings)
    return flags.select("transaction_id", "customer_id", F.explode(_hits()).alias("rule"))


def score_hits(flags: DataFrame) -> DataFrame:
    """Risk score and severity from rule flag columns; rows without hits are dropped.

    The score is the best hit's score plus 5 per further hit, capped at 100.
    """
    hits = _hits()
    best = F.greatest(*[F.when(F.col(r), F.lit(s)) for r, s in RULE_SCORES.items()])
    score = F.least(F.lit(100), best + (F.size(hits) - 1) * 5).cast("int")
    return (flags.withColumn("rules", hits).where(F.size("rules") > 0)
            .withColumn("risk_score", score)
            .withColumn("severity", F.when(F.col("risk_score") > 90, "Critical")
                        .when(F.col("risk_score") > 80, "High")
                        .when(F.col("risk_score") > 70, "Medium").otherwise("Low")))


def score_rule_hits(txns: DataFrame, accounts: DataFrame,
                    settings: RuleSettings = RuleSettings()) -> DataFrame:
    """One row per transaction with at least one hit: rules, risk_score and severity."""
    return score_hits(rule_flags(txns, accounts, settings)).select(
        "transaction_id", "customer_id", "rules", "risk_score", "severity")


EVALUATE_RULES_SQL = f"""
WITH it AS ({IMPOSSIBLE_TRAVEL_SQL}), {distinct_txns_cte()},
r AS (SELECT t.*, a.customer_id FROM dt t LEFT JOIN accounts a ON t.account_id = a.account_id),
k AS (SELECT transaction_id, customer_id, transaction_timestamp AS ts, location_country AS c
      FROM r WHERE customer_id IS NOT NULL),
vel AS (SELECT x.transaction_id FROM k x JOIN k y ON x.customer_id = y.customer_id
          AND y.ts >= x.ts - INTERVAL 300 SECOND
          AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id <= x.transaction_id))
        GROUP BY x.transaction_id HAVING COUNT(*) >= 3),
hop AS (SELECT DISTINCT x.transaction_id FROM k x JOIN k y ON x.customer_id = y.customer_id
          AND y.ts >= x.ts - INTERVAL 3600 SECOND
          AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id < x.transaction_id))
          AND x.c IS NOT NULL AND y.c IS NOT NULL AND x.c <> y.c)
SELECT transaction_id, customer_id, 'high_value' AS rule FROM r WHERE amount > 5000
UNION ALL SELECT r.transaction_id, r.customer_id, 'velocity' FROM r JOIN vel USING (transaction_id)
UNION ALL SELECT r.transaction_id, r.customer_id, 'geographic' FROM r
  WHERE r.customer_id IS NOT NULL AND (r.transaction_id IN (SELECT transaction_id FROM hop)
        OR r.transaction_id IN (SELECT transaction_id FROM it WHERE flagged))
UNION ALL SELECT transaction_id, customer_id, 'after_hours' FROM r
  WHERE (hour(transaction_timestamp) >= 22 OR hour(transaction_timestamp) < 6)
    AND {LIKELIHOOD_SQL} + {GEO_SQL} >= 5
"""

SCORE_RULE_HITS_SQL = f"""
WITH e AS ({EVALUATE_RULES_SQL}),
s AS (SELECT transaction_id, any_value(customer_id) AS customer_id, list_sort(list(rule)) AS rules,
        CAST(least(100, MAX(CASE rule WHEN 'geographic' THEN 90 WHEN 'high_value' THEN 85
                                 WHEN 'velocity' THEN 80 ELSE 65 END) + 5 * (COUNT(*) - 1)) AS INTEGER)
          AS risk_score
      FROM e GROUP BY transaction_id)
SELECT transaction_id, customer_id, rules, risk_score,
  CASE WHEN risk_score > 90 THEN 'Critical' WHEN risk_score > 80 THEN 'High'
       WHEN risk_score > 70 THEN 'Medium' ELSE 'Low' END AS severity
FROM s
"""
