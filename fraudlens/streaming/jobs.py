"""Structured Streaming jobs: live alerts, velocity, geography, metrics and label merging.

Every job reads arriving Parquet files with ``readStream``, keeps its
progress in a checkpoint, and writes through an exactly-once ``foreachBatch``
sink (see ``sinks``). Run with ``trigger(availableNow=True)`` it processes
whatever has arrived and stops, so a scheduler can start it again later and it
resumes from the checkpoint; with a processing-time trigger it runs
continuously. Final results do not depend on arrival order, batch split,
replays or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.functions.expressions import is_night, ts_micros
from fraudlens.functions.model import current_labels, customer_of_account, distinct_transactions
from fraudlens.functions.scoring import geo_points, likelihood_points
from fraudlens.functions.sequence import MICROS
from fraudlens.operators.geography import geo_alerts
from fraudlens.operators.incremental import ALERT_COLUMNS, MERGED_LABEL_COLUMNS, merge_labels, rule_alerts
from fraudlens.operators.rules import RuleSettings, rule_flags
from fraudlens.operators.velocity import velocity_alerts
from fraudlens.sources.tables import ALERTS, FRAUD_LABELS, TRANSACTIONS
from fraudlens.streaming.sinks import DAY, LIVE, BucketRecomputeSink, DayRecomputeSink, PartitionPerBatchSink


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of rows from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, sink, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; resumes from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _read(spark: SparkSession, path: str, columns: list[str], schema: T.StructType) -> DataFrame:
    try:
        rows = spark.read.parquet(path)
        return (rows.where(LIVE) if LIVE in rows.columns else rows).select(*columns)
    except Exception as err:  # nothing written yet: an empty result
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema).select(*columns)


#: Rules, bursts and hops look back hours at most. Nowhere on Earth is a day's flight away, so
#: travel is only impossible between transactions less than a day apart.
REACH_DAYS = 1


# -------- run_incremental_alerts
def run_incremental_alerts(spark: SparkSession, txn_stream: DataFrame, accounts: DataFrame,
                           out_dir: str, settings: RuleSettings = RuleSettings()) -> DataFrame:
    """Rule alerts over a transaction stream, equal to one run over the whole table."""
    def compute(history: DataFrame) -> DataFrame:
        return rule_alerts(rule_flags(history, accounts, settings)).select(*ALERT_COLUMNS)

    sink = DayRecomputeSink(f"{out_dir}/history", f"{out_dir}/alerts", compute,
                            result_time="alert_timestamp", reach_days=REACH_DAYS)
    run_available(txn_stream.select("transaction_id", "account_id", "transaction_timestamp", "amount", "channel",
                                    "location_country", "latitude", "longitude"), sink, f"{out_dir}/checkpoint")
    return read_alerts(spark, f"{out_dir}/alerts")


ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()), T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()), T.StructField("customer_id", T.StringType()),
    T.StructField("alert_type", T.StringType()), T.StructField("alert_timestamp", T.TimestampNTZType()),
    T.StructField("risk_score", T.IntegerType()), T.StructField("severity", T.StringType())])


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, ALERT_COLUMNS, ALERT_SCHEMA)


# -------- stream_rule_alerts
def stream_rule_alerts(spark: SparkSession, txn_stream: DataFrame, accounts: DataFrame,
                       out_dir: str, high_value: float = 5000, min_points: int = 5) -> DataFrame:
    """Live alerts for the two rules that need no history: high value and after hours."""
    lookup = customer_of_account(accounts)

    def compute(history: DataFrame) -> DataFrame:
        rows = distinct_transactions(history).join(lookup, "account_id", "left")
        hits = F.filter(F.array(
            F.when(F.col("amount") > high_value, F.lit("high_value")),
            F.when(is_night("transaction_timestamp")
                   & (likelihood_points() + geo_points() >= min_points), F.lit("after_hours"))),
            lambda x: x.isNotNull())
        return rows.select("transaction_id", "customer_id", F.explode(hits).alias("rule"),
                           "amount", "transaction_timestamp")

    sink = DayRecomputeSink(f"{out_dir}/history", f"{out_dir}/alerts", compute)
    run_available(txn_stream.select("transaction_id", "account_id", "transaction_timestamp", "amount", "channel",
                                    "location_country"), sink, f"{out_dir}/checkpoint")
    schema = T.StructType([T.StructField("transaction_id", T.StringType()),
                           T.StructField("customer_id", T.StringType()),
                           T.StructField("rule", T.StringType()),
                           T.StructField("amount", T.DecimalType(12, 2)),
                           T.StructField("transaction_timestamp", T.TimestampNTZType())])
    return _read(spark, f"{out_dir}/alerts", [f.name for f in schema.fields], schema)


# -------- stream_velocity
VELOCITY_COLUMNS = ["transaction_id", "customer_id", "window_end", "burst_count", "burst_amount",
                    "channels"]


def stream_velocity(spark: SparkSession, txn_stream: DataFrame, accounts: DataFrame,
                    out_dir: str, seconds: int = 300, min_count: int = 3) -> DataFrame:
    """Live velocity bursts per customer; late rows still count in their windows."""
    def compute(history: DataFrame) -> DataFrame:
        return velocity_alerts(history, accounts, None, seconds, min_count)

    sink = DayRecomputeSink(f"{out_dir}/history", f"{out_dir}/bursts", compute,
                            result_time="window_end", reach_days=-(-seconds // 86400))
    run_available(txn_stream.select("transaction_id", "account_id", "transaction_timestamp", "amount", "channel"),
                  sink, f"{out_dir}/checkpoint")
    schema = T.StructType([T.StructField("transaction_id", T.StringType()),
                           T.StructField("customer_id", T.StringType()),
                           T.StructField("window_end", T.TimestampNTZType()),
                           T.StructField("burst_count", T.LongType()),
                           T.StructField("burst_amount", T.DecimalType(22, 2)),
                           T.StructField("channels", T.ArrayType(T.StringType()))])
    return _read(spark, f"{out_dir}/bursts", VELOCITY_COLUMNS, schema)


# -------- stream_geo
def stream_geo(spark: SparkSession, txn_stream: DataFrame, accounts: DataFrame, out_dir: str) -> DataFrame:
    """Live country hops and impossible travel per customer."""
    def compute(history: DataFrame) -> DataFrame:
        return geo_alerts(history, accounts, keep=("transaction_timestamp",))

    sink = DayRecomputeSink(f"{out_dir}/history", f"{out_dir}/geo", compute, reach_days=REACH_DAYS)
    run_available(txn_stream.select("transaction_id", "account_id", "transaction_timestamp", "location_country",
                                    "latitude", "longitude"), sink, f"{out_dir}/checkpoint")
    schema = T.StructType([T.StructField("transaction_id", T.StringType()),
                           T.StructField("customer_id", T.StringType()),
                           T.StructField("country_hop", T.BooleanType()),
                           T.StructField("impossible_travel", T.BooleanType())])
    return _read(spark, f"{out_dir}/geo", [f.name for f in schema.fields], schema)


# -------- window_starts
def window_starts(micros_col, size_seconds: int, slide_seconds: int):
    """Starts (in micros) of all windows [start, start + size) holding the time, with
    starts at multiples of the slide from 1970-01-01."""
    size, slide = size_seconds * MICROS, slide_seconds * MICROS
    m = micros_col
    last = F.call_function("div", m - F.pmod(m, F.lit(slide)), F.lit(slide))
    first = F.call_function("div", (m - F.lit(size)) - F.pmod(m - F.lit(size), F.lit(slide)),
                            F.lit(slide)) + 1
    return F.transform(F.sequence(first, last), lambda k: k * F.lit(slide))


def stream_metrics(spark: SparkSession, txn_stream: DataFrame, labels: DataFrame, out_dir: str,
                   size_seconds: int = 3600, slide_seconds: int | None = None,
                   label_stream: DataFrame | None = None) -> DataFrame:
    """Live fraud metrics per event-time window; replays count once, late rows count.

    Each day keeps the partial sums that its transactions add to windows; the result adds them up.
    ``label_stream`` brings the rows that arrive in ``labels``: days whose transactions got a new or
    corrected label are then counted again, so windows follow later verdicts.
    """
    slide = slide_seconds or size_seconds
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud")).select(
        "transaction_id", "is_fraud")

    def compute(history: DataFrame) -> DataFrame:
        r = distinct_transactions(history).join(lab, "transaction_id", "left").withColumn(
            "_f", F.coalesce(F.col("is_fraud"), F.lit(False)))
        w = r.select("amount", "_f", F.to_date("transaction_timestamp").alias("_date"), F.explode(window_starts(
            ts_micros("transaction_timestamp"), size_seconds, slide)).alias("_start"))
        return w.groupBy("_start", "_date").agg(
            F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
            F.count_if("_f").alias("fraud_count"),
            F.sum(F.when(F.col("_f"), F.col("amount"))).alias("fraud_amount"))

    sink = DayRecomputeSink(f"{out_dir}/history", f"{out_dir}/windows", compute, result_time="_date")

    def relabel(batch: DataFrame, batch_id: int) -> None:
        stored = _read(spark, sink.history_path, ["transaction_id", DAY], T.StructType([
            T.StructField("transaction_id", T.StringType()), T.StructField(DAY, T.DateType())]))
        days = stored.join(batch.select("transaction_id").distinct(), "transaction_id", "left_semi")
        sink.recompute(spark, [r[0] for r in days.select(DAY).distinct().collect()])

    if label_stream is not None:
        run_available(label_stream, relabel, f"{out_dir}/label-checkpoint")
    run_available(txn_stream.select("transaction_id", "transaction_timestamp", "amount"), sink, f"{out_dir}/checkpoint")
    schema = T.StructType([T.StructField("_start", T.LongType()),
                           T.StructField("txn_count", T.LongType()),
                           T.StructField("total_amount", T.DecimalType(22, 2)),
                           T.StructField("fraud_count", T.LongType()),
                           T.StructField("fraud_amount", T.DecimalType(22, 2))])
    parts = _read(spark, f"{out_dir}/windows", [f.name for f in schema.fields], schema)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    start = F.timestamp_add("MICROSECOND", F.col("_start"), epoch)
    return (parts.groupBy("_start").agg(
        F.sum("txn_count").cast("long").alias("txn_count"),
        F.sum("total_amount").cast("decimal(22,2)").alias("total_amount"),
        F.sum("fraud_count").cast("long").alias("fraud_count"),
        F.coalesce(F.sum("fraud_amount"), F.lit(0)).cast("decimal(22,2)").alias("fraud_amount"))
        .select(start.alias("window_start"),
                F.timestamp_add("SECOND", F.lit(size_seconds), start).alias("window_end"),
                "txn_count", "total_amount", "fraud_count", "fraud_amount"))


# -------- merge_late_labels
def merge_late_labels(spark: SparkSession, label_stream: DataFrame, out_dir: str,
                      buckets: int = 64) -> DataFrame:
    """Upsert arriving label rows into a current-label table, one row per transaction."""
    stream = label_stream.where(F.col("transaction_id").isNotNull())

    def compute(history: DataFrame) -> DataFrame:
        merged, _ = merge_labels(None, None, history)
        return merged.select(*MERGED_LABEL_COLUMNS)

    sink = BucketRecomputeSink(f"{out_dir}/history", f"{out_dir}/current",
                               lambda: F.col("transaction_id"), compute, buckets)
    run_available(stream, sink, f"{out_dir}/checkpoint")
    schema = T.StructType([*[FRAUD_LABELS[c] for c in MERGED_LABEL_COLUMNS[:-1]],
                           T.StructField("label_count", T.LongType())])
    return _read(spark, f"{out_dir}/current", MERGED_LABEL_COLUMNS, schema)


# -------- stream_missed_fraud
MISSED_FRAUD = T.StructType([
    *[ALERTS[c] for c in ("alert_id", "transaction_id", "alert_type", "resolved_at")],
    *[FRAUD_LABELS[c] for c in ("fraud_type", "labeled_at")], TRANSACTIONS["amount"]])


def stream_missed_fraud(spark: SparkSession, label_stream: DataFrame, alerts: DataFrame, txns: DataFrame,
                        out_dir: str) -> DataFrame:
    """Alerts that were closed before their transaction was found to be fraud, to be reopened.

    Each batch adds, for every closed alert it speaks of, its latest label, fraud or not. The result
    takes the latest of all batches and keeps it if it is fraud. So a correction withdraws a row,
    whichever label arrives first, and a batch costs the same however many came before.
    """
    closed = alerts.where("resolved_at IS NOT NULL AND transaction_id IS NOT NULL").select(
        "alert_id", "transaction_id", "alert_type", "resolved_at")
    columns = ("label_id", "is_fraud", "fraud_type", "labeled_at")

    def contribute(batch: DataFrame) -> DataFrame:
        found = closed.join(current_labels(batch, columns), "transaction_id")
        amounts = distinct_transactions(txns.select("transaction_id", "amount")
                                        .join(found.select("transaction_id"), "transaction_id", "left_semi"))
        return found.join(amounts, "transaction_id", "left")

    run_available(label_stream, PartitionPerBatchSink(f"{out_dir}/verdicts", contribute), f"{out_dir}/checkpoint")
    schema = T.StructType([*MISSED_FRAUD.fields, FRAUD_LABELS["label_id"], FRAUD_LABELS["is_fraud"]])
    rows = _read(spark, f"{out_dir}/verdicts", schema.names, schema)
    latest = F.max_by(F.struct("*"), F.struct("labeled_at", "label_id")).alias("row")
    return (rows.groupBy("alert_id").agg(latest).select("row.*")
            .where("is_fraud AND labeled_at > resolved_at").select(*MISSED_FRAUD.names))


__all__ = ["file_stream", "run_available", "run_incremental_alerts", "stream_rule_alerts",
           "stream_velocity", "stream_geo", "stream_metrics", "merge_late_labels", "stream_missed_fraud", "read_alerts",
           "window_starts"]
