import pytest

from fraudlens.operators import amounts, devices, geography, rules, timing, velocity
from fraudlens.plans import detectors as P
from tests.oracle import assert_same

CASES = [
    (P.velocity_customers, velocity.VELOCITY_CUSTOMERS_SQL, False),
    (P.velocity_alerts, velocity.VELOCITY_ALERTS_SQL, False),
    (P.country_hops, geography.COUNTRY_HOPS_SQL, False),
    (P.impossible_travel, geography.IMPOSSIBLE_TRAVEL_SQL, False),
    (P.geo_risk_score, geography.GEO_RISK_SCORE_SQL, False),
    (P.fraud_by_hour, timing.FRAUD_BY_HOUR_SQL, True),
    (P.fraud_by_period, timing.FRAUD_BY_PERIOD_SQL, True),
    (P.time_risk_score, timing.TIME_RISK_SCORE_SQL, False),
    (P.multi_device_accounts, devices.MULTI_DEVICE_ACCOUNTS_SQL, False),
    (P.new_device_flags, devices.NEW_DEVICE_FLAGS_SQL, False),
    (P.shared_devices, devices.SHARED_DEVICES_SQL, False),
    (P.ip_changes, devices.IP_CHANGES_SQL, False),
    (P.device_location_mismatch, devices.DEVICE_LOCATION_MISMATCH_SQL, False),
    (P.amount_anomalies, amounts.AMOUNT_ANOMALIES_SQL, False),
    (P.evaluate_rules, rules.EVALUATE_RULES_SQL, False),
    (P.score_rule_hits, rules.SCORE_RULE_HITS_SQL, False),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_detector_matches_sql(spark, request, which, query, sql, ordered):
    path = request.getfixturevalue(which)
    df = query(spark, path)
    assert_same(df, path, sql, ordered=ordered)


@pytest.mark.parametrize("query", [P.velocity_alerts, P.country_hops, P.impossible_travel,
                                   P.multi_device_accounts, P.ip_changes, P.amount_anomalies,
                                   P.takeover_signals, P.shared_devices, P.new_device_flags])
def test_detector_flags_something(spark, sf001, query):
    df = query(spark, sf001)
    flag = [c for c in ("flagged", "new_device") if c in df.columns]
    if flag:
        assert df.where(df[flag[0]]).count() > 0
        assert df.where(~df[flag[0]]).count() > 0
    else:
        assert df.count() > 0


def test_hop_flags_have_every_row_and_need_no_join(spark):
    hour = 3600 * 10 ** 6
    rows = spark.createDataFrame(
        [("a", "c", "USA", 0), ("b", "c", None, 5), ("c", "c", "FRA", 10), ("d", "c", "FRA", hour), ("e", "c", "FRA", 2 * hour),
         ("f", "c", "USA", None), ("g", "d", "USA", 10)],
        "transaction_id string, customer_id string, location_country string, _m long")
    flags = geography.hop_flags(rows)
    assert {r.transaction_id: r.country_hop for r in flags.collect()} == {
        "a": False, "b": False, "c": True, "d": True, "e": False, "f": False, "g": False}
    assert "Join" not in flags._jdf.queryExecution().optimizedPlan().toString()
