"""Plan checks: no Cartesian products or Python UDFs anywhere, and the sequence detectors
neither funnel data into one partition nor re-aggregate bounded window frames."""

import re

import pytest

from fraudlens.plans import detectors, kpis, quality, reports

BATCH_QUERIES = [
    reports.transaction_summary, reports.daily_fraud_metrics, reports.daily_fraud_metrics_exact,
    reports.merchant_risk, reports.fraud_rate_by_channel, reports.high_risk_customers,
    kpis.fraud_kpis, kpis.profile_table, kpis.customer_risk_report, kpis.outlier_merchants,
    kpis.recent_alerts, kpis.access_summary, quality.duplicate_keys, quality.orphan_keys,
    quality.sensitive_columns, quality.enriched_transactions,
]
SEQUENCE_QUERIES = [
    detectors.velocity_customers, detectors.velocity_alerts, detectors.country_hops,
    detectors.impossible_travel, detectors.geo_risk_score, detectors.time_risk_score,
    detectors.multi_device_accounts, detectors.new_device_flags, detectors.ip_changes,
    detectors.device_location_mismatch, detectors.amount_anomalies, detectors.evaluate_rules,
    detectors.score_rule_hits, detectors.merchant_velocity,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES + SEQUENCE_QUERIES, ids=lambda q: q.__name__)
def test_no_cartesian_product_or_python_udf(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for node in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


@pytest.mark.parametrize("query", SEQUENCE_QUERIES, ids=lambda q: q.__name__)
def test_sequence_detectors_stay_partitioned(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "SinglePartition" not in plan
    # Bounded value frames are re-aggregated for every row; lag's one-row offset
    # frames (RowFrame, -1, -1) are constant work per row and are allowed.
    bounded = re.findall(r"specifiedwindowframe\(RangeFrame, -?\d+, -?\d+\)", plan)
    assert not bounded, bounded
