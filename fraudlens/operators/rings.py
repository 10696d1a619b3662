"""Rings of accounts that share devices, directly or over other accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.graph import connected_groups
from fraudlens.functions.model import current_labels, distinct_transactions
from fraudlens.functions.sequence import materialise
from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte


def fraud_rings(auths: DataFrame, txns: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per account of a ring, with the ring's size, devices and known fraud.

    Accounts are linked when card authorisations show them on the same device; a ring is
    everything such links reach. Each account of a device is linked to the device's smallest
    account only, so a device with very many accounts adds one link for each, not one for each two.
    """
    uses = materialise(auths.where("device_id IS NOT NULL AND account_id IS NOT NULL")
                       .select("account_id", "device_id").distinct())
    shared = (uses.groupBy("device_id").agg(F.min("account_id").alias("first"), F.max("account_id").alias("last"))
              .where("first < last").select("device_id", "first"))
    groups = materialise(connected_groups(uses.join(shared, "device_id"), "account_id", "first").select(
        F.col("id").alias("account_id"), F.col("group_id").alias("ring_id")))
    sizes = groups.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_accounts"))
    devices = (uses.join(groups, "account_id").select("ring_id", "device_id").distinct()
               .groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_devices")))
    fraud = (current_labels(labels, ("label_id", "labeled_at", "is_fraud")).where("is_fraud")
             .select("transaction_id"))
    losses = (distinct_transactions(txns.select("transaction_id", "account_id", "amount")
                                    .join(groups, "account_id"))
              .join(fraud, "transaction_id").groupBy("ring_id")
              .agg(F.count(F.lit(1)).alias("ring_fraud_count"), F.sum("amount").alias("ring_fraud_amount")))
    return (groups.join(sizes, "ring_id").join(devices, "ring_id").join(losses, "ring_id", "left")
            .select("account_id", "ring_id", "ring_accounts", "ring_devices",
                    F.coalesce("ring_fraud_count", F.lit(0)).cast("long").alias("ring_fraud_count"),
                    F.coalesce("ring_fraud_amount", F.lit(0)).cast("decimal(22,2)").alias("ring_fraud_amount")))


FRAUD_RINGS_SQL = f"""
WITH RECURSIVE {distinct_txns_cte()}, {latest_label_cte()},
uses AS (SELECT DISTINCT account_id, device_id FROM card_auths WHERE device_id IS NOT NULL),
links AS (SELECT DISTINCT x.account_id AS a, y.account_id AS b FROM uses x JOIN uses y USING (device_id)
          WHERE x.account_id <> y.account_id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
ring AS (SELECT a AS account_id, min(b) AS ring_id FROM reach GROUP BY a),
sizes AS (SELECT ring_id, count(*) AS ring_accounts FROM ring GROUP BY ring_id),
devices AS (SELECT ring_id, count(DISTINCT device_id) AS ring_devices FROM ring JOIN uses USING (account_id)
            GROUP BY ring_id),
losses AS (SELECT ring_id, count(*) AS n, sum(amount) AS amount FROM ring JOIN dt USING (account_id)
           JOIN cur USING (transaction_id) WHERE is_fraud GROUP BY ring_id)
SELECT account_id, ring_id, ring_accounts, ring_devices, coalesce(n, 0) AS ring_fraud_count,
  CAST(coalesce(amount, 0) AS DECIMAL(22,2)) AS ring_fraud_amount
FROM ring JOIN sizes USING (ring_id) JOIN devices USING (ring_id) LEFT JOIN losses USING (ring_id)
"""
