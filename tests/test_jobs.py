import datetime as dt

import pytest
from pyspark.sql import functions as F

from fraudlens.operators import incremental
from fraudlens.operators.rules import evaluate_rules
from fraudlens.plans import jobs
from fraudlens.sources import landing
from fraudlens.sources.tables import TXN_LANDING, load
from tests.oracle import assert_same, duckdb_rows


def test_dedupe_transactions(spark, odd_dir):
    out = jobs.dedupe_transactions(spark, odd_dir)
    assert_same(out, odd_dir, "SELECT DISTINCT * FROM txns")
    from fraudlens.functions.model import distinct_transactions
    assert distinct_transactions(out).count() == out.count()


def test_landing_matches_sql_and_quarantines(spark, odd_dir):
    good, bad = landing.load_landing_transactions(load(spark, odd_dir).txn_landing)
    assert_same(good, odd_dir, landing.LOAD_LANDING_TRANSACTIONS_SQL)
    reasons = {r.reason for r in bad.collect()}
    assert any(x.startswith("invalid amount") for x in reasons)
    assert any(x.startswith("missing") for x in reasons)
    total = load(spark, odd_dir).txn_landing.count()
    assert bad.count() + good.count() <= total


def test_landing_reads_csv_with_quotes(spark, tmp_path):
    # Made-up landing lines for the test, including quoted commas and null tokens.
    text = ("transaction_id,account_id,merchant_id,transaction_timestamp,amount,currency,"
            "transaction_type,channel,description,location_city,location_country,latitude,"
            "longitude,device_type,ip_address,status,reference_id\n"
            't1,a1,m1,2024-03-30 10:00:00,12.50,USD,Purchase,Online,"Shop, ""big"" one",'
            "Austin,USA,30.1,-97.7,Desktop,10.0.0.1,Completed,r1\n"
            "t2,a1,NULL,31/03/2024 10:00,1,USD,Purchase,Online,,,,,,,,,\n"
            "t3, a2 ,null,2024-03-30 11:00:00,abc,USD,Purchase,Online,,,,,,,,,\n")
    (tmp_path / "batch1.csv").write_text(text)
    lines = landing.read_landing_csv(spark, str(tmp_path))
    good, bad = landing.load_landing_transactions(lines)
    g = good.collect()
    assert [r.transaction_id for r in g] == ["t1"]
    assert g[0].description == 'Shop, "big" one'
    assert sorted((r.line_number, r.reason) for r in bad.collect()) == [
        (3, "invalid transaction_timestamp"), (4, "invalid amount")]


def test_landing_append_is_once(spark, odd_dir, tmp_path):
    good, _ = landing.load_landing_transactions(load(spark, odd_dir).txn_landing)
    target = str(tmp_path / "transactions")
    first = jobs.append_new(good, target).count()
    second = jobs.append_new(good, target).count()
    assert first == good.count() and second == 0
    assert spark.read.parquet(target).count() == first


def test_incremental_alerts_rerun_appends_nothing(spark, odd_dir, tmp_path):
    t = load(spark, odd_dir)
    new = incremental.generate_alerts_incremental(t.txns, t.accounts, t.alerts,
                                                  jobs.SLICE_FROM, jobs.SLICE_TO)
    target = str(tmp_path / "alerts")
    jobs.append_new(new, target, "alert_id")
    stored = spark.read.parquet(target)
    assert stored.count() == new.count() > 0
    again = incremental.generate_alerts_incremental(t.txns, t.accounts, stored,
                                                    jobs.SLICE_FROM, jobs.SLICE_TO)
    assert again.count() == 0
    hits = (evaluate_rules(t.txns, t.accounts)
            .join(t.txns.dropDuplicates(["transaction_id"]), "transaction_id")
            .where((F.col("transaction_timestamp") > F.lit(jobs.SLICE_FROM).cast("timestamp_ntz"))
                   & (F.col("transaction_timestamp") <= F.lit(jobs.SLICE_TO).cast("timestamp_ntz"))))
    assert hits.count() == new.count()


@pytest.mark.parametrize("job, table", [
    (jobs.label_transactions, "fraud_labels"), (jobs.build_alerts, "alerts"),
    (jobs.generate_alerts_incremental, "rule_alerts"), (jobs.load_landing_transactions, "transactions"),
    (jobs.load_landing_transactions, "quarantine"), (jobs.stream_rule_alerts, "alerts"),
    (jobs.stream_metrics, "windows"), (jobs.stream_velocity, "history")])
def test_second_run_into_the_same_folder_adds_nothing(spark, odd_dir, tmp_path, job, table):
    job(spark, odd_dir, out=str(tmp_path))
    first = spark.read.parquet(str(tmp_path / table)).count()
    job(spark, odd_dir, out=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / table)).count() == first > 0


def test_merge_labels_is_order_free_and_repeat_safe(spark, odd_dir):
    labels = load(spark, odd_dir).fraud_labels
    a, b = labels.randomSplit([0.5, 0.5], seed=7)
    cur1, seen1 = incremental.merge_labels(None, None, a)
    cur1, seen1 = incremental.merge_labels(cur1, seen1, b)
    cur2, seen2 = incremental.merge_labels(None, None, b)
    cur2, seen2 = incremental.merge_labels(cur2, seen2, a)
    cur3, _ = incremental.merge_labels(cur2, seen2, a)
    cols = incremental.MERGED_LABEL_COLUMNS
    one = sorted(map(tuple, cur1.select(*cols).collect()))
    assert one == sorted(map(tuple, cur2.select(*cols).collect()))
    assert one == sorted(map(tuple, cur3.select(*cols).collect()))
    _, want = duckdb_rows(odd_dir, "SELECT COUNT(DISTINCT transaction_id) FROM fraud_labels")
    assert len(one) == want[0][0]


def test_daily_batch_accounts_for_every_line_and_loads_once(spark, odd_dir, tmp_path):
    out = str(tmp_path / "kept")
    t = load(spark, odd_dir)
    first = {r.file_name: r for r in jobs.load_daily_batch(spark, odd_dir, out).collect()}
    good, bad = landing.load_landing_transactions(t.txn_landing)
    assert sum(r.lines for r in first.values()) == t.txn_landing.count()
    assert sum(r.bad for r in first.values()) == bad.count()
    fresh = good.join(t.txns, "transaction_id", "left_anti").select("transaction_id").distinct().count()
    assert sum(r.loaded for r in first.values()) == fresh > 0
    assert all(r.lines == r.bad + r.repeated + r.conflicting + r.loaded for r in first.values())
    kept = {name: spark.read.parquet(f"{out}/{name}") for name in ("transactions", "fraud_labels", "alerts")}
    assert kept["fraud_labels"].where("is_fraud").count() == sum(r.fraud_count for r in first.values())
    sizes = {name: df.count() for name, df in kept.items()}
    assert sizes == {"transactions": fresh, "fraud_labels": fresh, "alerts": sum(r.alert_count for r in first.values())}
    second = jobs.load_daily_batch(spark, odd_dir, out).collect()
    assert sum(r.loaded + r.fraud_count + r.alert_count for r in second) == 0
    assert {r.file_name: (r.bad, r.conflicting) for r in second} == {k: (r.bad, r.conflicting) for k, r in first.items()}
    assert {name: spark.read.parquet(f"{out}/{name}").count() for name in sizes} == sizes


def test_lines_of_a_known_transaction_repeat_or_conflict(spark):
    # Made-up landing lines for the test.
    base = dict.fromkeys(landing.FIELDS, "") | {
        "account_id": "a", "transaction_timestamp": "2024-03-10 02:30:00", "amount": "5.00", "transaction_type": "Purchase"}
    lines = [("f2", 2, "t1", "5"), ("f1", 9, "t1", "5.00"), ("f1", 10, "t1", "6"), ("f1", 2, "old", "5"),
             ("f1", 3, "old", "7"), ("f1", 4, "t2", "x"), ("f2", 3, "t2", "1")]
    rows = [base | {"file_name": f, "line_number": n, "transaction_id": i, "amount": a} for f, n, i, a in lines]
    df = spark.createDataFrame(rows, TXN_LANDING)
    held = landing.parse_landing(df.where("transaction_id = 'old' AND line_number = 2")).select(*landing.FIELDS)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = landing.judge_lines(df, held).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {(r.file_name, r.line_number): r.outcome for r in found} == {
        ("f1", 2): "repeated", ("f1", 3): "conflicting", ("f1", 4): "bad", ("f1", 9): "loaded",
        ("f1", 10): "conflicting", ("f2", 2): "repeated", ("f2", 3): "loaded"}
    assert {r.transaction_timestamp for r in found} == {dt.datetime(2024, 3, 10, 2, 30)}


def test_lines_of_a_file_read_in_parts_keep_their_numbers(spark, tmp_path):
    for name, lines in [("big", 3000), ("small", 3)]:
        (tmp_path / f"{name}.csv").write_text(",".join(landing.FIELDS) + "\n" + "".join(
            f"t{k},a" + "," * (len(landing.FIELDS) - 2) + "\n" for k in range(2, lines + 2)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = landing.read_landing_csv(spark, str(tmp_path))
        assert rows.selectExpr("count(*)", "count_if('t' || line_number = transaction_id)").first() == (3003, 3003)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
