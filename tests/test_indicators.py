import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudlens.functions.model import current_labels
from fraudlens.operators import amounts, devices, geography, indicators, rules
from fraudlens.sources.tables import TRANSACTIONS, load


def test_takeover_signals_follow_definition(spark, sf001):
    t = load(spark, sf001)
    got = {r.transaction_id: (r.amount_anomaly, r.new_country)
           for r in indicators.takeover_signals(t.txns, t.accounts).collect()}
    new_dev = {r.transaction_id for r in devices.new_device_flags(t.txns).where("new_device").collect()}
    anomaly = {r.transaction_id for r in amounts.amount_anomalies(t.txns, t.accounts).collect()}
    country = {r.transaction_id for r in geography.geo_risk_score(t.txns, t.accounts)
               .where("new_country").collect()}
    want = {tid: (tid in anomaly, tid in country) for tid in new_dev if tid in anomaly or tid in country}
    assert got == want and len(got) > 0


def test_fraud_indicators_follow_definition(spark, odd_dir):
    t = load(spark, odd_dir)
    out = {r.indicator: r for r in indicators.fraud_indicators(t.txns, t.accounts, t.fraud_labels).collect()}
    assert list(out) == list(indicators.INDICATORS)
    end = F.lit(indicators.AS_OF).cast("timestamp_ntz")
    hist = t.txns.where(F.col("transaction_timestamp") <= end)
    lab = current_labels(t.fraud_labels, ("label_id", "labeled_at", "is_fraud"))
    scope = {r.transaction_id: bool(r.is_fraud) for r in
             hist.dropDuplicates(["transaction_id"])
             .where(F.col("transaction_timestamp") > end - F.expr("INTERVAL 30 DAYS"))
             .join(lab, "transaction_id").collect()}
    flags = rules.rule_flags(hist, t.accounts).collect()
    sets = {name: {r.transaction_id for r in flags if r[name]}
            for name in ("high_value", "velocity", "geographic", "after_hours")}
    sets["new_device"] = {r.transaction_id for r in devices.new_device_flags(hist).where("new_device").collect()}
    sets["ip_change"] = {r.transaction_id for r in devices.ip_changes(hist).collect()}
    sets["amount_anomaly"] = {r.transaction_id for r in amounts.amount_anomalies(hist, t.accounts).collect()}
    overall = sum(scope.values()) / len(scope)
    for name, ids in sets.items():
        flagged = [tid for tid in ids if tid in scope]
        fraud = sum(scope[tid] for tid in flagged)
        r = out[name]
        assert (r.flagged, r.fraud_count) == (len(flagged), fraud), name
        if flagged and overall:
            assert abs(r.lift - (fraud / len(flagged)) / overall) < 1e-9
        else:
            assert r.lift is None


def test_indicators_share_stored_rows_and_keep_what_each_detector_finds(spark, tmp_path):
    draw = random.Random(7)
    start = dt.datetime(2024, 3, 20)
    rows = [(f"t{k:03d}", draw.choice(["a", "b", "nobody's", "unknown", None]),
             start + dt.timedelta(seconds=draw.randint(0, 40000)) if k % 20 else None,
             Decimal(9000 if k % 30 == 7 else draw.randint(10, 12)), draw.choice(["Online", None]), draw.choice(["USA", "FRA", None]),
             *draw.choice([(Decimal(40), Decimal(-74)), (Decimal(48), Decimal(2)), (None, None)]),
             draw.choice(["Phone", None]), draw.choice(["1.1.1.1", "2.2.2.2", None])) for k in range(150)]
    names = ["transaction_id", "account_id", "transaction_timestamp", "amount", "channel", "location_country",
             "latitude", "longitude", "device_type", "ip_address"]
    schema = StructType([TRANSACTIONS[n] for n in names])
    spark.createDataFrame(rows + rows[:30], schema).write.parquet(f"{tmp_path}/txns")
    txns = spark.read.schema(schema).parquet(f"{tmp_path}/txns")
    accounts = spark.createDataFrame([("a", "c"), ("b", "c"), ("nobody's", None), (None, "c")], "account_id string, customer_id string")
    found = indicators.indicator_flags(txns, accounts)
    assert found.inputFiles() == []  # no detector goes back to the table
    got = found.collect()
    ids = lambda df: {r.transaction_id for r in df.collect()}
    want = {"new_device": ids(devices.new_device_flags(txns).where("new_device")),
            "ip_change": ids(devices.ip_changes(txns)),
            "amount_anomaly": ids(amounts.amount_anomalies(txns, accounts))}
    for r in rules.rule_flags(txns, accounts).collect():
        for name in ("high_value", "velocity", "geographic", "after_hours"):
            want.setdefault(name, set()).update([r.transaction_id] if r[name] else [])
    assert {name: {r.transaction_id for r in got if r[name]} for name in want} == want and all(want.values())
    assert len(got) == 150
