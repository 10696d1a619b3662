"""Repeatable samples and approximate aggregates for inspection and dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import fraud_flag, hash_bucket
from fraudlens.functions.model import current_labels, customer_of_account, distinct_transactions


def sample_transactions(txns: DataFrame, n: int = 100) -> DataFrame:
    """Distinct transactions whose id hashes to bucket 0 of ``n`` (about one in n).

    The hash depends only on the id, so the filter runs before de-duplication
    and the sample is the same on every run and partitioning.
    """
    return distinct_transactions(txns.where(hash_bucket("transaction_id", "sample", n) == 0))


SAMPLE_TRANSACTIONS_SQL = """
SELECT DISTINCT * FROM txns
WHERE CAST(('0x' || substr(md5(transaction_id || '|sample'), 1, 15)) AS BIGINT) % 100 = 0
"""


def approx_daily_affected_customers(txns: DataFrame, accounts: DataFrame, labels: DataFrame,
                                    rsd: float = 0.01) -> DataFrame:
    """Per day: exact transactions, estimated active and fraud-affected customers (HyperLogLog++)."""
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
    rows = (distinct_transactions(txns.select("transaction_id", "account_id", "transaction_timestamp"))
            .join(customer_of_account(accounts), "account_id")
            .where(F.col("customer_id").isNotNull())
            .join(lab.select("transaction_id", "is_fraud"), "transaction_id", "left"))
    return (rows.groupBy(F.to_date("transaction_timestamp").alias("transaction_date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
                 F.approx_count_distinct(F.when(fraud_flag(), F.col("customer_id")), rsd)
                 .alias("affected_customers"))
            .orderBy("transaction_date"))


QUANTILES = (0.5, 0.95, 0.99)


def approx_amount_quantiles_by_channel(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile amount per channel (rank error 1/accuracy)."""
    rows = distinct_transactions(txns.select("transaction_id", "channel", "amount"))
    q = F.percentile_approx("amount", list(QUANTILES), accuracy)
    return (rows.groupBy("channel").agg(F.count(F.lit(1)).alias("transactions"), q.alias("_q"))
            .select("channel", "transactions",
                    *[F.col("_q")[i].cast("decimal(12,2)").alias(name)
                      for i, name in enumerate(("p50", "p95", "p99"))]))
