"""The monitoring dashboard's five panels.

headline KPIs, the daily trend (each transaction and alert once), fraud by
channel, high-risk customers and the newest alerts. Each panel is an ordinary
DataFrame; ``panel_rows`` flattens them into one JSON-per-row table a
dashboard can read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.kpis import fraud_kpis, recent_alerts
from fraudlens.operators.reports import (daily_fraud_metrics_exact, fraud_rate_by_channel,
                                         high_risk_customers)

PANELS = ("kpis", "daily_trend", "fraud_by_channel", "high_risk_customers", "recent_alerts")


def dashboard_panels(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                     labels: DataFrame, alerts: DataFrame) -> dict[str, DataFrame]:
    return {
        "kpis": fraud_kpis(txns, labels, accounts),
        "daily_trend": daily_fraud_metrics_exact(txns, labels, alerts),
        "fraud_by_channel": fraud_rate_by_channel(txns, labels),
        "high_risk_customers": high_risk_customers(customers, alerts),
        "recent_alerts": recent_alerts(alerts, txns, customers),
    }


def panel_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels as (panel, position, row as JSON), each panel in its own order.

    Every panel is small (one row, one row per day or channel, or a top-k), so
    numbering rows in one window per panel is bounded.
    """
    parts = []
    for name, df in panels.items():
        ordered = df.withColumn("_pos", F.monotonically_increasing_id())
        parts.append(ordered.select(
            F.lit(name).alias("panel"),
            F.row_number().over(Window.orderBy("_pos")).cast("int").alias("position"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("payload")))
    return reduce(DataFrame.unionByName, parts)
