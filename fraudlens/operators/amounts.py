"""Amount anomalies against each customer's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import mean_half_up, ts_micros
from fraudlens.functions.model import customer_transactions
from fraudlens.functions.sequence import DEFAULT_BUCKET_SECONDS, prior_totals
from fraudlens.functions.sqltext import distinct_txns_cte


def amount_anomalies(txns: DataFrame, accounts: DataFrame, z: float = 3.0, min_history: int = 5,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                     customer_rows: DataFrame | None = None) -> DataFrame:
    """Transactions above the customer's prior mean plus ``z`` prior sample deviations.

    Count, sum and sum of squares of earlier amounts are exact decimals carried
    across time buckets; mean and deviation are rounded half-up to 6 places
    before the comparison. ``customer_rows`` may supply the distinct transactions
    that have a customer, with it attached.
    """
    source = customer_rows if customer_rows is not None else customer_transactions(txns, accounts)
    rows = (source
            .select("transaction_id", "customer_id", "amount",
                    ts_micros("transaction_timestamp").alias("_m")))
    a = F.col("amount")
    hist = prior_totals(rows, "customer_id", "_m", "transaction_id",
                        {"_sx": a, "_sxx": a * a}, bucket_seconds)
    n = F.col("prior_count")
    mean = mean_half_up("_sx", n, 2, 6, 38).cast("double")
    nd = n.cast("decimal(20,0)")
    spread = nd * F.col("_sxx") - F.col("_sx") * F.col("_sx")
    var = spread.cast("double") / F.nullif(n * (n - 1), F.lit(0)).cast("double")
    std = F.round(F.sqrt(F.greatest(var, F.lit(0.0))), 6)
    scored = hist.where(n >= min_history).select(
        "transaction_id", "customer_id", "amount", "prior_count",
        mean.alias("prior_mean"), std.alias("prior_stddev"))
    limit = F.col("prior_mean") + F.lit(float(z)) * F.col("prior_stddev")
    return scored.where(F.col("amount").cast("double") > limit)


AMOUNT_ANOMALIES_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT t.transaction_id, a.customer_id, t.transaction_timestamp AS ts, t.amount
      FROM dt t JOIN accounts a ON t.account_id = a.account_id WHERE a.customer_id IS NOT NULL),
h AS (SELECT *, COUNT(*) OVER w AS n, SUM(amount) OVER w AS sx, SUM(amount * amount) OVER w AS sxx
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY ts, transaction_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s AS (SELECT transaction_id, customer_id, amount, n AS prior_count,
        CAST(CAST((20000 * CAST(sx * 100 AS HUGEINT) + n) // (2 * n) AS DECIMAL(38,0)) * 0.000001 AS DOUBLE)
          AS prior_mean,
        round(sqrt(greatest(CAST(n * sxx - sx * sx AS DOUBLE) / (n * (n - 1)), 0)), 6) AS prior_stddev
      FROM h WHERE n >= 5)
SELECT * FROM s WHERE CAST(amount AS DOUBLE) > prior_mean + 3 * prior_stddev
"""
