"""Runnable queries that prepare and steer investigations: ``query(spark, path) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import backtest, cases, rings
from fraudlens.sources.tables import load


def fraud_rings(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return rings.fraud_rings(t.card_auths, t.txns, t.fraud_labels)


def group_alerts_into_cases(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return cases.group_alerts_into_cases(t.alerts, t.accounts, t.txns)


def backtest_alert_rules(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return backtest.backtest_alert_rules(t.txns, t.accounts, t.fraud_labels)
