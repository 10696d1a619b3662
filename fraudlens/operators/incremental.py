"""Incremental alert generation and current-label merging.

Alert ids are the md5 of transaction id and rule, so generating the same
slice twice yields the same ids and an anti-join against stored alerts makes
appends repeat-safe without a transactional table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.model import LABEL_COLUMNS
from fraudlens.operators.kpis import ntz
from fraudlens.operators.rules import RuleSettings, rule_flags, score_hits

ALERT_COLUMNS = ["alert_id", "transaction_id", "account_id", "customer_id", "alert_type",
                 "alert_timestamp", "risk_score", "severity"]


def rule_alerts(flags: DataFrame) -> DataFrame:
    """One alert row per transaction and rule hit, scored per transaction."""
    scored = score_hits(flags)
    return scored.select(
        "transaction_id", "account_id", "customer_id", "transaction_timestamp", "risk_score",
        "severity", F.explode("rules").alias("alert_type")).select(
        F.md5(F.concat(F.col("transaction_id"), F.lit("|"), F.col("alert_type"))).alias("alert_id"),
        "transaction_id", "account_id", "customer_id", "alert_type",
        F.col("transaction_timestamp").alias("alert_timestamp"), "risk_score", "severity")


def generate_alerts_incremental(txns: DataFrame, accounts: DataFrame, alerts: DataFrame,
                                from_ts, to_ts,
                                settings: RuleSettings = RuleSettings()) -> DataFrame:
    """Alerts for transactions in (from_ts, to_ts] not already in ``alerts``.

    Rules see all transactions up to ``to_ts``, so windows reaching back before
    the slice are complete.
    """
    lo, hi = ntz(from_ts), ntz(to_ts)
    ts = F.col("transaction_timestamp")
    flags = rule_flags(txns.where(ts <= hi), accounts, settings).where(ts > lo)
    stored = alerts.select("alert_id").where(F.col("alert_id").isNotNull())
    return rule_alerts(flags).join(stored, "alert_id", "left_anti").select(*ALERT_COLUMNS)


def merge_labels(current: DataFrame | None, seen: DataFrame | None,
                 batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of label rows into the current-label table; returns (current, seen).

    ``current`` holds one label per transaction: the latest labeled_at, ties to
    the greatest label_id, a NULL time counting as earliest. ``seen`` holds each
    distinct (transaction_id, label_id) once, so label_count is exact and
    re-merging a batch changes nothing. Both are plain aggregates keyed by
    transaction_id: no per-transaction list is ever built.
    """
    cols = [c for c in LABEL_COLUMNS if c != "notes"]
    incoming = batch.where(F.col("transaction_id").isNotNull()).select("transaction_id", *cols)
    rows = incoming if current is None else current.select("transaction_id", *cols).unionByName(incoming)
    ids = incoming.select("transaction_id", "label_id")
    seen_all = (ids if seen is None else seen.select("transaction_id", "label_id").unionByName(ids)
                ).distinct()
    best = F.max(F.struct("labeled_at", "label_id", *[c for c in cols
                                                      if c not in ("labeled_at", "label_id")]))
    counts = seen_all.groupBy("transaction_id").agg(
        F.count("label_id").alias("label_count"))
    merged = (rows.groupBy("transaction_id").agg(best.alias("_b"))
              .join(counts, "transaction_id", "left")
              .select("transaction_id", *[F.col("_b." + c).alias(c) for c in cols],
                      F.coalesce("label_count", F.lit(0)).cast("long").alias("label_count")))
    return merged, seen_all


MERGED_LABEL_COLUMNS = ["transaction_id", "label_id", "is_fraud", "fraud_type",
                        "confidence_score", "detection_method", "labeled_at", "labeled_by",
                        "label_count"]
