"""Runnable jobs that write tables: ``job(spark, path) -> DataFrame``.

Jobs that add to a table take ``out``, the folder that keeps their tables and stream progress from
run to run: a later run appends only rows not stored yet, and a stream takes only files it has not
read. Without it a run starts anew under the shared output location (see
``fraudlens.sources.storage``). Results are read back from storage, so they have no lineage back
to the inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions.model import distinct_transactions
from fraudlens.operators import incremental, labelling, masking
from fraudlens.sources import catalog, landing
from fraudlens.sources.storage import append_parquet, is_directory, run_dir, write_parquet
from fraudlens.sources.tables import FRAUD_LABELS, MODEL_TABLES, TRANSACTIONS, load, table_path
from fraudlens.streaming import jobs as streams

# The slice the incremental job checks by default: the last week of the window.
SLICE_FROM = "2024-03-25 00:00:00"
SLICE_TO = "2024-04-01 00:00:00"


def dedupe_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Write the transactions table with one row per transaction_id."""
    out = run_dir(spark, "dedupe_transactions") + "/transactions"
    write_parquet(distinct_transactions(load(spark, path).txns), out)
    return spark.read.schema(TRANSACTIONS).parquet(out)


def append_new(rows: DataFrame, target: str, key: str | None = None) -> DataFrame:
    """Append the rows that ``target`` does not hold yet; returns the appended rows.

    Rows are known by ``key``, or else compared in all columns, so that a known id which arrives
    with other values is not lost. Appending the same rows again appends nothing.
    """
    try:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(target)
        equal = [rows[c].eqNullSafe(stored[c]) for c in ([key] if key else rows.columns)]
        rows = rows.join(stored, equal, "left_anti")
    except Exception as err:  # an empty target
        if "PATH_NOT_FOUND" not in str(err):
            raise
    staged = rows.checkpoint(eager=True)
    append_parquet(staged, target)
    return staged


def load_landing_transactions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Parse landing lines, quarantine bad ones with a reason, append good rows once."""
    base = out or run_dir(spark, "load_landing_transactions")
    good, bad = landing.load_landing_transactions(load(spark, path).txn_landing)
    good = good.checkpoint(eager=True)
    append_new(bad, f"{base}/quarantine")
    append_new(good, f"{base}/transactions")
    return good


def deploy_dataset(spark: SparkSession, path: str, db: str = "fraudlens") -> DataFrame:
    """Set up a dataset as a database of typed, commented tables and stored reporting views."""
    t = load(spark, path)
    return catalog.deploy_dataset(spark, {name: t.table(name) for name in MODEL_TABLES}, db,
                                  run_dir(spark, "deploy_dataset"))


def publish_masked_dataset(spark: SparkSession, path: str, salt: str = "demo") -> DataFrame:
    """Write copies of all six tables without personal data; returns the customers' copy."""
    t, base = load(spark, path), run_dir(spark, "publish_masked_dataset")
    for name in MODEL_TABLES:
        write_parquet(masking.mask_table(t.table(name), name, salt), f"{base}/{name}")
    return spark.read.parquet(f"{base}/customers")


def load_daily_batch(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load landing lines into kept transactions, labels and alerts, and account for each file's lines.

    Transactions are appended last. A run that stops before has loaded nothing as far as the next
    one can tell, and that one adds only the labels and alerts still missing.
    """
    base, t = out or run_dir(spark, "load_daily_batch"), load(spark, path)
    held = t.txns
    if is_directory(spark, f"{base}/transactions"):
        held = held.unionByName(spark.read.schema(TRANSACTIONS).parquet(f"{base}/transactions"))
    lines = landing.judge_lines(t.txn_landing, held).checkpoint(eager=True)
    loaded = lines.where(F.col("outcome") == landing.LOADED)
    fields = loaded.select(*landing.FIELDS)
    labels = labelling.label_transactions(fields).select(*FRAUD_LABELS.names)
    alerts = labelling.alert_rows(labelling.build_alerts(fields, labels, t.accounts))
    refused = lines.where(F.col("outcome").isin(landing.BAD, landing.CONFLICTING))
    append_new(refused.select("file_name", "line_number", "reason"), f"{base}/quarantine")
    append_new(alerts, f"{base}/alerts", "alert_id")
    append_new(labels, f"{base}/fraud_labels", "label_id")
    append_new(fields, f"{base}/transactions", "transaction_id")

    marks = (loaded.select("transaction_id")
             .join(labels.select("transaction_id", "is_fraud"), "transaction_id")
             .join(alerts.select("transaction_id", F.lit(True).alias("alerted")), "transaction_id", "left"))
    is_ = lambda outcome: F.col("outcome") == outcome
    return (lines.select("file_name", "outcome", "amount", F.when(is_(landing.LOADED), F.col("transaction_id"))
                         .alias("transaction_id"))
            .join(marks, "transaction_id", "left").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(is_(o)).alias(o) for o in (landing.BAD, landing.REPEATED, landing.CONFLICTING, landing.LOADED)],
        F.coalesce(F.sum(F.when(is_(landing.LOADED), F.col("amount"))), F.lit(0)).cast("decimal(22,2)").alias("loaded_amount"),
        F.count_if("is_fraud").alias("fraud_count"), F.count_if("alerted").alias("alert_count")))


def label_transactions(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Label every transaction and append the labels to a fraud_labels table."""
    table = (out or run_dir(spark, "label_transactions")) + "/fraud_labels"
    labels = labelling.label_transactions(load(spark, path).txns)
    append_new(labels.select(*[f.name for f in FRAUD_LABELS.fields]), table, "label_id")
    return (spark.read.schema(FRAUD_LABELS).parquet(table)
            .select("label_id", "transaction_id", "is_fraud", "fraud_type", "confidence_score",
                    "detection_method", "labeled_at", "labeled_by"))


def build_alerts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Derive alert cases from labelled transactions and append them to an alerts table."""
    t = load(spark, path)
    table = (out or run_dir(spark, "build_alerts")) + "/alerts"
    alerts = labelling.build_alerts(t.txns, t.fraud_labels, t.accounts)
    append_new(labelling.alert_rows(alerts), table, "alert_id")
    return spark.read.parquet(table).select(
        "alert_id", "transaction_id", "account_id", "customer_id", "alert_timestamp",
        "alert_type", "severity", "status", "risk_score")


def generate_alerts_incremental(spark: SparkSession, path: str, from_ts=SLICE_FROM,
                                to_ts=SLICE_TO, out: str | None = None) -> DataFrame:
    """Check one time slice against the four rules and append the alerts not yet stored."""
    t = load(spark, path)
    table = (out or run_dir(spark, "generate_alerts_incremental")) + "/rule_alerts"
    new = incremental.generate_alerts_incremental(t.txns, t.accounts, t.alerts, from_ts, to_ts)
    return append_new(new, table, "alert_id")


def _source(spark: SparkSession, path: str, name: str, schema):
    """A stream over a table's files: its folder, or the single file inside ``path``."""
    location = table_path(path, name)
    if is_directory(spark, location):
        return streams.file_stream(spark, location, schema)
    return streams.file_stream(spark, path, schema, glob=location.rsplit("/", 1)[1])


def run_incremental_alerts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Alert generation as a restartable stream over arriving transaction files."""
    t = load(spark, path)
    return streams.run_incremental_alerts(spark, _source(spark, path, "transactions", TRANSACTIONS),
                                          t.accounts, out or run_dir(spark, "run_incremental_alerts"))


def stream_rule_alerts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = load(spark, path)
    return streams.stream_rule_alerts(spark, _source(spark, path, "transactions", TRANSACTIONS),
                                      t.accounts, out or run_dir(spark, "stream_rule_alerts"))


def stream_velocity(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = load(spark, path)
    return streams.stream_velocity(spark, _source(spark, path, "transactions", TRANSACTIONS),
                                   t.accounts, out or run_dir(spark, "stream_velocity"))


def stream_geo(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = load(spark, path)
    return streams.stream_geo(spark, _source(spark, path, "transactions", TRANSACTIONS),
                              t.accounts, out or run_dir(spark, "stream_geo"))


def stream_metrics(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = load(spark, path)
    return streams.stream_metrics(spark, _source(spark, path, "transactions", TRANSACTIONS),
                                  t.fraud_labels, out or run_dir(spark, "stream_metrics"),
                                  label_stream=_source(spark, path, "fraud_labels", FRAUD_LABELS))


def stream_missed_fraud(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    t = load(spark, path)
    return streams.stream_missed_fraud(spark, _source(spark, path, "fraud_labels", FRAUD_LABELS), t.alerts,
                                       t.txns, out or run_dir(spark, "stream_missed_fraud"))


def merge_late_labels(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return streams.merge_late_labels(spark, _source(spark, path, "fraud_labels", FRAUD_LABELS),
                                     out or run_dir(spark, "merge_late_labels"))


__all__ = ["deploy_dataset", "publish_masked_dataset", "dedupe_transactions", "load_landing_transactions", "load_daily_batch", "label_transactions",
           "build_alerts", "generate_alerts_incremental", "run_incremental_alerts",
           "stream_rule_alerts", "stream_velocity", "stream_geo", "stream_metrics",
           "stream_missed_fraud", "merge_late_labels", "generate_sample_dataset", "generate_lookalike_data", "refresh_dashboard"]


def generate_sample_dataset(spark: SparkSession, path: str, copies: int = 1) -> DataFrame:
    """Generate related tables ``copies`` times the dataset's size, write them, and report
    load checks (row counts and fraud rates) read back from what was written."""
    from fraudlens.operators import generate
    t = load(spark, path)
    base = run_dir(spark, "generate_sample_dataset")
    tables = generate.generate_dataset(t.customers, t.accounts, t.merchants, t.txns, copies)
    written = {}
    for name, df in tables.items():
        write_parquet(df, f"{base}/{name}")
        written[name] = spark.read.parquet(f"{base}/{name}")
    return generate.load_checks(written)


def generate_lookalike_data(spark: SparkSession, path: str, factor: float = 2.5, seed: str | None = None) -> DataFrame:
    """Profile a dataset, make new tables ``factor`` times its size from the saved profile alone,
    and report how common each value is in both. A new ``seed`` is drawn unless one is given."""
    from fraudlens.operators import lookalike
    t, base = load(spark, path), run_dir(spark, "generate_lookalike_data")

    def saved(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
        return {name: spark.read.schema(df.schema).parquet(write_parquet(df, f"{base}/{folder}/{name}"))
                for name, df in tables.items()}

    given = saved(lookalike.profile({name: t.table(name) for name in lookalike.CATEGORIES}), "profile")
    new = saved(lookalike.generate(given, factor, seed or uuid.uuid4().hex), "tables")
    return lookalike.resemblance(given, saved(lookalike.profile(new), "new_profile"))


def refresh_dashboard(spark: SparkSession, path: str) -> DataFrame:
    """Recompute the five dashboard panels and write them as one panel table."""
    from fraudlens.operators import dashboard
    t = load(spark, path)
    out = run_dir(spark, "refresh_dashboard") + "/panels"
    panels = dashboard.dashboard_panels(t.customers, t.accounts, t.txns, t.fraud_labels, t.alerts)
    write_parquet(dashboard.panel_rows(panels), out, partition_by=["panel"])
    return spark.read.parquet(out).select("panel", "position", "payload")
