"""Streams must give the batch answer whatever the arrival order, batch split,
replays or restarts."""

import datetime as dt
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte
from fraudlens.operators.geography import geo_alerts
from fraudlens.operators.incremental import ALERT_COLUMNS, MERGED_LABEL_COLUMNS, generate_alerts_incremental, merge_labels
from fraudlens.operators.rules import rule_flags
from fraudlens.operators.velocity import velocity_alerts
from fraudlens.sources.tables import FRAUD_LABELS, TRANSACTIONS, load
from fraudlens.streaming import jobs as S
from fraudlens.streaming.sinks import DayRecomputeSink
from tests.oracle import assert_same


def _split_files(src: str, dest, parts: int, seed: int, replays: int = 25):
    """Shuffle a table's rows, re-send some rows later, and cut it into files."""
    table = pq.read_table(src)
    import numpy as np
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    again = rng.choice(table.num_rows, size=replays, replace=False)
    shuffled = pa.concat_tables([table.take(order), table.take(again)])
    files = []
    step = -(-shuffled.num_rows // parts)
    dest.mkdir()
    for i in range(parts):
        path = dest / f"part-{i:03d}.parquet"
        pq.write_table(shuffled.slice(i * step, step), path)
        files.append(path)
    return files


def _run_in_two_phases(spark, tmp_path, odd_dir, table, schema, run):
    staged = _split_files(f"{odd_dir}/{table}.parquet", tmp_path / "staged", 6, seed=11)
    source = tmp_path / "source"
    source.mkdir()
    out = str(tmp_path / "out")
    for f in staged[:3]:
        shutil.copy(f, source / f.name)
    run(S.file_stream(spark, str(source), schema, max_files=1), out)
    for f in staged[3:]:
        shutil.copy(f, source / f.name)
    return run(S.file_stream(spark, str(source), schema, max_files=2), out)


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_run_incremental_alerts_equals_batch(spark, odd_dir, tmp_path):
    t = load(spark, odd_dir)
    got = _run_in_two_phases(spark, tmp_path, odd_dir, "txns", TRANSACTIONS,
                             lambda s, out: S.run_incremental_alerts(spark, s, t.accounts, out))
    empty = spark.createDataFrame([], S.ALERT_SCHEMA)
    want = generate_alerts_incremental(t.txns, t.accounts, empty, "1900-01-01 00:00:00",
                                       "2100-01-01 00:00:00")
    assert want.count() > 0
    _same(got.select(*ALERT_COLUMNS), want.select(*ALERT_COLUMNS))
    kept = set(spark.read.parquet(str(tmp_path / "out" / "history")).columns)
    assert "amount" in kept and not kept & {"merchant_id", "description", "reference_id", "ip_address"}


def test_stream_velocity_equals_batch(spark, odd_dir, tmp_path):
    t = load(spark, odd_dir)
    got = _run_in_two_phases(spark, tmp_path, odd_dir, "txns", TRANSACTIONS,
                             lambda s, out: S.stream_velocity(spark, s, t.accounts, out))
    want = velocity_alerts(t.txns, t.accounts, None)
    assert want.count() > 0
    _same(got, want.select(*S.VELOCITY_COLUMNS))


def test_stream_geo_equals_batch(spark, odd_dir, tmp_path):
    t = load(spark, odd_dir)
    got = _run_in_two_phases(spark, tmp_path, odd_dir, "txns", TRANSACTIONS,
                             lambda s, out: S.stream_geo(spark, s, t.accounts, out))
    want = geo_alerts(t.txns, t.accounts)
    assert want.count() > 0
    _same(got, want)


def test_stream_rule_alerts_equals_batch(spark, odd_dir, tmp_path):
    t = load(spark, odd_dir)
    got = _run_in_two_phases(spark, tmp_path, odd_dir, "txns", TRANSACTIONS,
                             lambda s, out: S.stream_rule_alerts(spark, s, t.accounts, out))
    flags = rule_flags(t.txns, t.accounts)
    want = flags.select("transaction_id", "customer_id", F.explode(F.filter(F.array(
        F.when(F.col("high_value"), F.lit("high_value")),
        F.when(F.col("after_hours"), F.lit("after_hours"))), lambda x: x.isNotNull())).alias("rule"),
        "amount", "transaction_timestamp")
    assert want.count() > 0
    _same(got, want)


@pytest.mark.parametrize("size,slide", [(3600, 3600), (7200, 1800)])
def test_stream_metrics_equals_batch(spark, odd_dir, tmp_path, size, slide):
    t = load(spark, odd_dir)
    got = _run_in_two_phases(spark, tmp_path, odd_dir, "txns", TRANSACTIONS,
                             lambda s, out: S.stream_metrics(spark, s, t.fraud_labels, out, size, slide))
    sql = f"""
    WITH {distinct_txns_cte()}, {latest_label_cte()},
    w AS (SELECT t.amount, coalesce(cur.is_fraud, false) AS f,
            unnest(generate_series((epoch_us(t.transaction_timestamp) - {size * 10**6}) // {slide * 10**6} + 1,
                                   epoch_us(t.transaction_timestamp) // {slide * 10**6})) AS k
          FROM dt t LEFT JOIN cur ON t.transaction_id = cur.transaction_id)
    SELECT make_timestamp(k * {slide * 10**6}) AS window_start,
      make_timestamp(k * {slide * 10**6} + {size * 10**6}) AS window_end,
      COUNT(*) AS txn_count, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount,
      COUNT(*) FILTER (WHERE f) AS fraud_count,
      CAST(COALESCE(SUM(amount) FILTER (WHERE f), 0) AS DECIMAL(22,2)) AS fraud_amount
    FROM w GROUP BY k"""
    assert_same(got, odd_dir, sql)


def test_merge_late_labels_equals_batch(spark, odd_dir, tmp_path):
    got = _run_in_two_phases(spark, tmp_path, odd_dir, "fraud_labels", FRAUD_LABELS,
                             lambda s, out: S.merge_late_labels(spark, s, out, buckets=8))
    want, _ = merge_labels(None, None, load(spark, odd_dir).fraud_labels)
    _same(got, want.select(*MERGED_LABEL_COLUMNS))


MISSED_FRAUD_SQL = """
SELECT a.alert_id, a.transaction_id, a.alert_type, a.resolved_at, cur.fraud_type, cur.labeled_at, dt.amount
FROM alerts a JOIN cur ON a.transaction_id = cur.transaction_id LEFT JOIN dt ON a.transaction_id = dt.transaction_id
WHERE cur.is_fraud AND cur.labeled_at > a.resolved_at"""


def test_stream_missed_fraud_equals_batch(spark, odd_dir, tmp_path):
    t = load(spark, odd_dir)
    got = _run_in_two_phases(spark, tmp_path, odd_dir, "fraud_labels", FRAUD_LABELS,
                             lambda s, out: S.stream_missed_fraud(spark, s, t.alerts, t.txns, out))
    assert got.count() > 0
    assert_same(got, odd_dir, f"WITH {distinct_txns_cte()}, {latest_label_cte()} {MISSED_FRAUD_SQL}")


def _label(label_id, transaction_id, is_fraud, labeled_at):
    return [{"label_id": label_id, "transaction_id": transaction_id, "is_fraud": is_fraud, "fraud_type": "Stolen",
             "labeled_at": labeled_at}]


def test_corrected_labels_withdraw_missed_fraud_and_reach_old_windows(spark, odd_dir, tmp_path):
    t = load(spark, odd_dir)
    alert = t.alerts.where("resolved_at IS NOT NULL AND transaction_id IS NOT NULL").join(
        t.txns.select("transaction_id"), "transaction_id", "left_semi").first()
    (tmp_path / "labels").mkdir()
    later = lambda days: alert.resolved_at + dt.timedelta(days)
    seen, counts = [], []
    for k, (fraud, day) in enumerate([(True, 1), (False, 3), (True, 2), (True, 4)]):
        spark.createDataFrame(_label(f"l{k}", alert.transaction_id, fraud, later(day)), FRAUD_LABELS).write.mode(
            "append").parquet(str(tmp_path / "labels"))
        stream = lambda: S.file_stream(spark, str(tmp_path / "labels"), FRAUD_LABELS)
        found = S.stream_missed_fraud(spark, stream(), t.alerts, t.txns, str(tmp_path / "missed"))
        seen.append(sorted(r.labeled_at for r in found.where(F.col("alert_id") == alert.alert_id).collect()))
        txns = S.file_stream(spark, odd_dir, TRANSACTIONS, glob="txns.parquet")
        windows = S.stream_metrics(spark, txns, spark.read.schema(FRAUD_LABELS).parquet(str(tmp_path / "labels")),
                                   str(tmp_path / "metrics"), label_stream=stream())
        counts.append(windows.agg(F.sum("fraud_count"), F.sum("txn_count")).first()[:])
    assert seen == [[later(1)], [], [], [later(4)]]
    total = t.txns.select("transaction_id").distinct().count()
    assert counts == [(1, total), (0, total), (0, total), (1, total)]


def test_a_late_row_reads_and_replaces_a_few_days_only(spark, tmp_path):
    read = []

    def compute(history):
        read.append(sorted(r.t.day for r in history.collect()))
        return history

    sink = DayRecomputeSink(str(tmp_path / "history"), str(tmp_path / "out"), compute, time="t", reach_days=1)
    rows = lambda days: spark.createDataFrame([(dt.datetime(2024, 1, d),) for d in days], "t timestamp_ntz")
    sink(rows(range(1, 21)), 0)
    sink(rows([10]), 1)
    sink(rows([]), 2)
    assert read == [list(range(1, 21)), [9, 10, 10, 11]]
    sink(rows([10]), 1)  # a batch that is run again replaces itself
    kept = spark.read.parquet(str(tmp_path / "out")).where("_live")
    assert sorted(r.t.day for r in kept.collect()) == sorted([*range(1, 21), 10])
