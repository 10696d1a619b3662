"""Runnable report queries over a dataset folder: ``query(spark, path) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import reports as R
from fraudlens.sources.tables import load


def transaction_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per-customer summary, also published as the view ``transaction_summary``."""
    t = load(spark, path)
    df = R.transaction_summary(t.customers, t.accounts, t.txns, t.fraud_labels)
    df.createOrReplaceTempView("transaction_summary")
    return df


def daily_fraud_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Daily metrics with the alert fan-out, also published as the view ``daily_fraud_metrics``."""
    t = load(spark, path)
    df = R.daily_fraud_metrics(t.txns, t.fraud_labels, t.alerts)
    df.createOrReplaceTempView("daily_fraud_metrics")
    return df


def daily_fraud_metrics_exact(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return R.daily_fraud_metrics_exact(t.txns, t.fraud_labels, t.alerts)


def merchant_risk(spark: SparkSession, path: str) -> DataFrame:
    """Per-merchant risk, also published as the view ``merchant_risk``."""
    t = load(spark, path)
    df = R.merchant_risk(t.merchants, t.txns, t.fraud_labels)
    df.createOrReplaceTempView("merchant_risk")
    return df


def total_fraud_amount(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return R.total_fraud_amount(t.txns, t.fraud_labels)


def fraud_rate_by_channel(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return R.fraud_rate_by_channel(t.txns, t.fraud_labels)


def high_risk_customers(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return R.high_risk_customers(t.customers, t.alerts)


def monthly_fraud_trend(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return R.monthly_fraud_trend(t.txns, t.fraud_labels)


def fraud_count_by_name(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return R.fraud_count_by_name(t.customers, t.accounts, t.txns, t.fraud_labels)


def overall_fraud_rate(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return R.overall_fraud_rate(t.fraud_labels)


def table_row_counts(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return R.table_row_counts({"customers": t.customers, "accounts": t.accounts,
                               "merchants": t.merchants, "transactions": t.txns,
                               "fraud_labels": t.fraud_labels, "alerts": t.alerts})
