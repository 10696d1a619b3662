import datetime as dt
from decimal import Decimal

import pytest

from fraudlens.operators import monitoring, semantic
from fraudlens.plans import detectors as P
from fraudlens.plans import quality
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_merchant_velocity_and_backlog_match_sql(spark, request, which):
    path = request.getfixturevalue(which)
    assert_same(P.merchant_velocity(spark, path), path, monitoring.MERCHANT_VELOCITY_SQL)
    assert_same(P.alert_backlog_age(spark, path), path, monitoring.ALERT_BACKLOG_AGE_SQL, ordered=True)


def test_merchant_velocity_with_lower_bar_matches_sql(spark, sf001):
    from fraudlens.sources.tables import load
    got = monitoring.merchant_velocity(load(spark, sf001).txns, seconds=3600, min_count=3)
    sql = (monitoring.MERCHANT_VELOCITY_SQL.replace("INTERVAL 300 SECOND", "INTERVAL 3600 SECOND")
           .replace("COUNT(*) >= 10", "COUNT(*) >= 3"))
    assert got.count() > 0
    assert_same(got, sf001, sql)


def test_label_latency_counts_and_quantiles(spark, odd_dir):
    got = {r.detection_method: r for r in P.label_latency(spark, odd_dir).collect()}
    _, want = duckdb_rows(odd_dir, monitoring.LABEL_LATENCY_COUNTS_SQL)
    assert len(got) == len(want)
    for method, n, mean in want:
        r = got[method]
        assert r.labels == n and abs(r.mean_minutes - mean) < 1e-6
        assert r.p50_minutes <= r.p95_minutes


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_bursts_maturity_exposure_and_facts_match_sql(spark, request, which):
    path = request.getfixturevalue(which)
    assert_same(P.merchant_velocity_accounts(spark, path), path, monitoring.MERCHANT_VELOCITY_ACCOUNTS_SQL)
    assert_same(P.fraud_label_maturity(spark, path), path, monitoring.FRAUD_LABEL_MATURITY_SQL)
    assert_same(P.customer_fraud_exposure_trend(spark, path), path,
                monitoring.CUSTOMER_FRAUD_EXPOSURE_TREND_SQL)
    assert_same(quality.facts_by_dimension(spark, path), path, semantic.FACTS_BY_DIMENSION_SQL)


def test_accounts_of_a_burst_by_hand(spark):
    """Made-up payments: repeated rows, a negative id, equal times and a window's very edge."""
    start = dt.datetime(2024, 1, 1, 5, 59, 30)
    rows = [(-2, "a", 0), (1, "a", 0), (2, "b", 60), (10, "a", 60), (9, "c", 61)]
    data = spark.createDataFrame([(i, a, "m", start + dt.timedelta(seconds=s), Decimal(i)) for i, a, s in rows],
                                 "auth_id long, account_id string, merchant_id string, "
                                 "auth_timestamp timestamp_ntz, amount decimal(12,2)")
    found = monitoring.merchant_velocity_accounts(data.union(data), seconds=60, min_count=3).collect()
    assert {(r.auth_id, r.burst_count, r.account_count, int(r.burst_amount)) for r in found} == {
        (2, 3, 2, 1), (10, 4, 2, 11), (9, 3, 3, 21)}
