"""Combined behavioural signals: account takeover and the strength of each indicator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import fraud_flag, rate_pct, ts_micros
from fraudlens.functions.model import (current_labels, customer_of_account, customer_transactions,
                                       distinct_transactions, with_customer)
from fraudlens.functions.sequence import materialise
from fraudlens.operators.amounts import amount_anomalies
from fraudlens.operators.devices import ip_changes, new_device_flags
from fraudlens.operators.geography import first_seen_country_ids
from fraudlens.operators.kpis import AS_OF, ntz
from fraudlens.operators.rules import rule_flags

INDICATORS = ("high_value", "velocity", "geographic", "after_hours", "new_device", "ip_change",
              "amount_anomaly")


def _ids(df: DataFrame, name: str) -> DataFrame:
    return df.select("transaction_id").distinct().withColumn(name, F.lit(True))


def new_country_ids(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    rows = (customer_transactions(txns, accounts)
            .select("transaction_id", "customer_id", "location_country",
                    ts_micros("transaction_timestamp").alias("_m")))
    return first_seen_country_ids(rows)


# -------- takeover_signals
def takeover_signals(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """A new device together with an unusual amount or a country new to the customer."""
    new_dev = new_device_flags(txns).where(F.col("new_device")).select("transaction_id", "account_id")
    anomaly = _ids(amount_anomalies(txns, accounts), "amount_anomaly")
    country = _ids(new_country_ids(txns, accounts), "new_country")
    out = (new_dev.join(anomaly, "transaction_id", "left").join(country, "transaction_id", "left")
           .select("transaction_id", "account_id",
                   F.coalesce("amount_anomaly", F.lit(False)).alias("amount_anomaly"),
                   F.coalesce("new_country", F.lit(False)).alias("new_country"))
           .where(F.col("amount_anomaly") | F.col("new_country")))
    return (out.join(customer_of_account(accounts), "account_id", "left")
            .select("transaction_id", "account_id", "customer_id", "amount_anomaly", "new_country"))


# -------- indicator_flags
def indicator_flags(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """All seven indicator flags per distinct transaction.

    Repeated transactions are dropped and customers looked up once; all detectors read the stored rows.
    """
    seen = materialise(distinct_transactions(txns).select(
        "transaction_id", "account_id", "transaction_timestamp", "amount", "channel", "location_country",
        "latitude", "longitude", "device_type", "ip_address", ts_micros("transaction_timestamp").alias("_m")))
    rows = materialise(with_customer(seen.drop("device_type", "ip_address"), accounts, "left"))
    flags = rule_flags(txns, accounts, rows=rows)
    nd = new_device_flags(txns, rows=seen).where(F.col("new_device")).select(
        "transaction_id", F.lit(True).alias("_nd"))
    ip = _ids(ip_changes(txns, rows=seen), "_ip")
    am = _ids(amount_anomalies(txns, accounts, customer_rows=rows.where(F.col("customer_id").isNotNull())), "_am")
    out = (flags.join(nd, "transaction_id", "left").join(ip, "transaction_id", "left")
           .join(am, "transaction_id", "left"))
    return out.select(
        "transaction_id", "transaction_timestamp", "high_value", "velocity", "geographic",
        "after_hours", F.coalesce("_nd", F.lit(False)).alias("new_device"),
        F.coalesce("_ip", F.lit(False)).alias("ip_change"),
        F.coalesce("_am", F.lit(False)).alias("amount_anomaly"))


def fraud_indicators(txns: DataFrame, accounts: DataFrame, labels: DataFrame, as_of=AS_OF,
                     days: int = 30) -> DataFrame:
    """Flagged count, fraud rate and lift of each indicator over recent labelled activity.

    Flags see all history up to ``as_of``; the scope is labelled transactions
    in (as_of - days, as_of]. Always seven rows.
    """
    end = ntz(as_of)
    history = txns.where(F.col("transaction_timestamp") <= end)
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
    scoped = (indicator_flags(history, accounts)
              .where(F.col("transaction_timestamp") > end - F.expr(f"INTERVAL {days} DAYS"))
              .join(lab.select("transaction_id", "is_fraud"), "transaction_id"))
    fraud = fraud_flag()
    agg = scoped.agg(F.count(F.lit(1)).alias("_n"), F.count_if(fraud).alias("_f"), *[
        e for name in INDICATORS for e in (
            F.count_if(F.col(name)).alias("n_" + name),
            F.count_if(F.col(name) & fraud).alias("f_" + name))])
    rows = agg.select("_n", "_f", F.explode(F.array(*[
        F.struct(F.lit(i).alias("k"), F.lit(name).alias("indicator"),
                 F.col("n_" + name).alias("flagged"), F.col("f_" + name).alias("fraud_count"))
        for i, name in enumerate(INDICATORS)])).alias("x"))
    share = F.col("x.fraud_count").cast("double") / F.nullif(F.col("x.flagged"), F.lit(0))
    overall = F.col("_f").cast("double") / F.nullif(F.col("_n"), F.lit(0))
    return (rows.select(
        F.col("x.k").alias("_k"), "x.indicator", "x.flagged", "x.fraud_count",
        rate_pct("x.fraud_count", "x.flagged").alias("fraud_rate_pct"),
        (share / F.nullif(overall, F.lit(0.0))).alias("lift"))
        .orderBy("_k").drop("_k"))
