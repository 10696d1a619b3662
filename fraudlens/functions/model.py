"""Common derived inputs: distinct transactions, current labels, customer lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABEL_COLUMNS = ("label_id", "is_fraud", "fraud_type", "confidence_score", "detection_method",
                 "labeled_at", "labeled_by", "notes")


def distinct_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction_id.

    Replayed rows are exact copies, so any copy will do. De-duplicating on the
    id (rather than on whole rows) lets the optimizer drop every column the
    caller does not use before the shuffle.
    """
    return txns.dropDuplicates(["transaction_id"])


def current_labels(labels: DataFrame, columns: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """The label of each transaction: its row with the latest labeled_at, ties to the
    greatest label_id, a NULL labeled_at counting as earliest.

    Written as a ``max`` over a struct so the choice is a partial aggregate: each
    map task keeps only its best row per transaction before the shuffle.
    """
    extra = [c for c in columns if c not in ("labeled_at", "label_id")]
    best = F.max(F.struct(F.col("labeled_at"), F.col("label_id"), *[F.col(c) for c in extra]))
    keep = [c for c in columns if c in labels.columns]
    return (labels.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(best.alias("_best"))
            .select("transaction_id", *[F.col("_best." + c).alias(c) for c in keep]))


def customer_of_account(accounts: DataFrame) -> DataFrame:
    """account_id -> customer_id lookup (account_id is unique in accounts)."""
    return accounts.select("account_id", "customer_id").where(F.col("account_id").isNotNull())


def with_customer(txns: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Attach the account's customer_id; ``how='inner'`` also drops unknown accounts."""
    return txns.join(customer_of_account(accounts), "account_id", how)


def customer_transactions(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct transactions whose account is known and has a non-NULL customer."""
    return (with_customer(distinct_transactions(txns), accounts, "inner")
            .where(F.col("customer_id").isNotNull()))
