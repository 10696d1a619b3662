"""Runnable detector and rule queries over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import amounts, devices, geography, indicators, monitoring, rules, timing, velocity
from fraudlens.sources.tables import load


def velocity_customers(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return velocity.velocity_customers(t.txns, t.accounts)


def velocity_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Velocity alerts, also published as the view ``velocity_alerts``."""
    t = load(spark, path)
    df = velocity.velocity_alerts(t.txns, t.accounts, t.fraud_labels)
    df.createOrReplaceTempView("velocity_alerts")
    return df


def country_hops(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return geography.country_hops(t.txns, t.accounts)


def impossible_travel(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return geography.impossible_travel(t.txns, t.accounts)


def geo_risk_score(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return geography.geo_risk_score(t.txns, t.accounts)


def fraud_by_hour(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return timing.fraud_by_hour(t.txns, t.fraud_labels)


def fraud_by_period(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return timing.fraud_by_period(t.txns, t.fraud_labels)


def time_risk_score(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return timing.time_risk_score(t.txns, t.accounts)


def multi_device_accounts(spark: SparkSession, path: str) -> DataFrame:
    return devices.multi_device_accounts(load(spark, path).txns)


def new_device_flags(spark: SparkSession, path: str) -> DataFrame:
    return devices.new_device_flags(load(spark, path).txns)


def shared_devices(spark: SparkSession, path: str) -> DataFrame:
    return devices.shared_devices(load(spark, path).txns)


def ip_changes(spark: SparkSession, path: str) -> DataFrame:
    return devices.ip_changes(load(spark, path).txns)


def device_location_mismatch(spark: SparkSession, path: str) -> DataFrame:
    return devices.device_location_mismatch(load(spark, path).txns)


def amount_anomalies(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return amounts.amount_anomalies(t.txns, t.accounts)


def takeover_signals(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return indicators.takeover_signals(t.txns, t.accounts)


def fraud_indicators(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return indicators.fraud_indicators(t.txns, t.accounts, t.fraud_labels)


def evaluate_rules(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return rules.evaluate_rules(t.txns, t.accounts)


def score_rule_hits(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return rules.score_rule_hits(t.txns, t.accounts)


def merchant_velocity(spark: SparkSession, path: str) -> DataFrame:
    return monitoring.merchant_velocity(load(spark, path).txns)


def alert_backlog_age(spark: SparkSession, path: str) -> DataFrame:
    return monitoring.alert_backlog_age(load(spark, path).alerts)


def label_latency(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return monitoring.label_latency(t.txns, t.fraud_labels)


def merchant_velocity_accounts(spark: SparkSession, path: str) -> DataFrame:
    return monitoring.merchant_velocity_accounts(load(spark, path).card_auths)


def fraud_label_maturity(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return monitoring.fraud_label_maturity(t.txns, t.fraud_labels)


def customer_fraud_exposure_trend(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return monitoring.customer_fraud_exposure_trend(t.txns, t.accounts, t.fraud_labels)
