"""Splitting a customer's timeline into small time buckets must not change any result."""

from fraudlens.operators import amounts, devices, geography, rules, timing, velocity
from fraudlens.sources.tables import load


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_small_buckets_match_default(spark, odd_dir):
    t = load(spark, odd_dir)
    tiny = 300
    _same(velocity.velocity_alerts(t.txns, t.accounts, t.fraud_labels),
          velocity.velocity_alerts(t.txns, t.accounts, t.fraud_labels, bucket_seconds=tiny))
    _same(geography.country_hops(t.txns, t.accounts),
          geography.country_hops(t.txns, t.accounts, bucket_seconds=tiny))
    _same(geography.impossible_travel(t.txns, t.accounts),
          geography.impossible_travel(t.txns, t.accounts, bucket_seconds=tiny))
    _same(amounts.amount_anomalies(t.txns, t.accounts),
          amounts.amount_anomalies(t.txns, t.accounts, bucket_seconds=tiny))
    _same(timing.time_risk_score(t.txns, t.accounts).drop("habit_distance_hours"),
          timing.time_risk_score(t.txns, t.accounts, bucket_seconds=tiny).drop("habit_distance_hours"))
    _same(devices.ip_changes(t.txns), devices.ip_changes(t.txns, bucket_seconds=tiny))
    _same(devices.multi_device_accounts(t.txns),
          devices.multi_device_accounts(t.txns, bucket_seconds=tiny))
    _same(rules.rule_flags(t.txns, t.accounts),
          rules.rule_flags(t.txns, t.accounts, rules.RuleSettings(bucket_seconds=tiny)))
