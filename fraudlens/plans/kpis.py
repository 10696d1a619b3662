"""Runnable KPI and analysis queries over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import kpis as K
from fraudlens.sources.tables import load


def fraud_kpis(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.fraud_kpis(t.txns, t.fraud_labels, t.accounts)


def average_transaction_value(spark: SparkSession, path: str) -> DataFrame:
    return K.average_transaction_value(load(spark, path).txns)


def alert_resolution_rate(spark: SparkSession, path: str) -> DataFrame:
    return K.alert_resolution_rate(load(spark, path).alerts)


def high_risk_ratio(spark: SparkSession, path: str) -> DataFrame:
    return K.high_risk_ratio(load(spark, path).customers)


def detection_precision(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.detection_precision(t.alerts, t.fraud_labels)


def top_merchants_by_volume(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.top_merchants_by_volume(t.merchants, t.txns)


def repeatedly_flagged_customers(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.repeatedly_flagged_customers(t.txns, t.accounts, t.fraud_labels)


def average_amount_by_category(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.average_amount_by_category(t.txns, t.merchants)


def profile_table(spark: SparkSession, path: str, table: str = "transactions") -> DataFrame:
    return K.profile_table(load(spark, path).table(table))


def amount_fraud_correlation(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.amount_fraud_correlation(t.txns, t.fraud_labels)


def amount_band_fraud_rates(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.amount_band_fraud_rates(t.txns, t.fraud_labels)


def fraud_rate_month_over_month(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.fraud_rate_month_over_month(t.txns, t.fraud_labels)


def customer_risk_report(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.customer_risk_report(t.customers, t.accounts, t.txns, t.fraud_labels, t.alerts)


def segment_exposure(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.segment_exposure(t.customers, t.accounts, t.txns, t.fraud_labels)


def outlier_merchants(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.outlier_merchants(t.merchants, t.txns, t.fraud_labels)


def recent_alerts(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.recent_alerts(t.alerts, t.txns, t.customers)


def fraud_pattern_breakdown(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return K.fraud_pattern_breakdown(t.txns, t.fraud_labels)


def access_summary(spark: SparkSession, path: str) -> DataFrame:
    return K.access_summary(load(spark, path).access_log)
