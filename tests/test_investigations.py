"""Rings, cases and rule backtests against SQL, and the shapes that make them hard."""

import random

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.graph import connected_groups
from fraudlens.operators.backtest import BACKTEST_SQL
from fraudlens.operators.cases import ALERT_CASES_SQL, group_alerts_into_cases
from fraudlens.operators.rings import FRAUD_RINGS_SQL, fraud_rings
from fraudlens.plans import investigations
from fraudlens.sources.tables import ALERTS, load
from tests.oracle import assert_same


@pytest.mark.parametrize("query,sql", [
    (investigations.fraud_rings, FRAUD_RINGS_SQL),
    (investigations.group_alerts_into_cases, ALERT_CASES_SQL),
    (investigations.backtest_alert_rules, BACKTEST_SQL)])
def test_queries_equal_sql(spark, sf001, odd_dir, query, sql):
    for path in (sf001, odd_dir):
        assert_same(query(spark, path), path, sql)


def test_groups_of_any_shape(spark):
    draw = random.Random(4)
    chain = [(k, k + 1) for k in range(1000, 1300)]
    star = [(5000, k) for k in range(2000, 2600)]
    loose = [(draw.randint(0, 400), draw.randint(0, 400)) for _ in range(150)]
    links = chain + star + loose + loose[:20] + [(7, None), (None, None)]
    group = {}
    for a, b in chain + star + loose:
        if a != b:
            merged = group.get(a, {a}) | group.get(b, {b})
            group.update(dict.fromkeys(merged, merged))
    found = connected_groups(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()
    assert {r.id: r.group_id for r in found} == {k: min(g) for k, g in group.items()} and len(found) == len(group)
    assert connected_groups(spark.createDataFrame([], "a int, b int"), "a", "b").count() == 0


def test_chains_and_a_device_that_everybody_uses(spark, sf0001):
    t = load(spark, sf0001)
    uses = [(f"c{k:03d}", d) for k in range(60) for d in (k, k + 1)] + [(f"x{k:03d}", 999) for k in range(500)]
    auths = spark.createDataFrame(uses + uses[:9] + [("alone", 7777), ("c000", None)], "account_id string, device_id long")
    rings = {r.account_id: r for r in fraud_rings(auths, t.txns, t.fraud_labels).collect()}
    assert len(rings) == 560 and "alone" not in rings
    assert {(r.ring_id, r.ring_accounts, r.ring_devices, r.ring_fraud_count) for r in rings.values()} == {
        ("c000", 60, 61, 0), ("x000", 500, 1, 0)}


def test_cases_continue_across_time_buckets(spark, sf0001):
    t = load(spark, sf0001)
    day = "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, {})"
    alerts = spark.range(300).select(F.format_string("a%03d", "id").alias("alert_id"), F.lit("c").alias("customer_id"),
                                     F.expr(day.format("cast(id * 20 + if(id >= 200, 5, 0) as int)")).alias("alert_timestamp"))
    alerts = alerts.select(*[(F.col(f.name) if f.name in alerts.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in ALERTS.fields])
    found = group_alerts_into_cases(alerts, t.accounts, t.txns, bucket_seconds=86400).orderBy("case_id").collect()
    assert [(r.case_id, r.alert_count, r.open_count, r.severity) for r in found] == [
        ("a000", 200, 200, None), ("a200", 100, 100, None)]
