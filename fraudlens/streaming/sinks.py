"""Exactly-once ``foreachBatch`` sinks for streams whose results must not depend on
arrival order, batch split, replays or restarts.

A transaction that arrives late can change results of other transactions of
its customer (a burst now holds one more row, a predecessor changes). Dropping
rows behind a watermark would make results depend on arrival order, so these
sinks keep every row:

* ``DayRecomputeSink`` appends each batch to a history table partitioned by
  (day, batch id) and recomputes only the days whose results the batch can
  change, from those days and the few before them. Repeated transactions are
  dropped there, so a stream needs no state for the ids it has seen.
* ``BucketRecomputeSink`` does the same by bucket of an entity, for rows that
  have no time to go by; it recomputes a touched bucket from its whole history.
* ``PartitionPerBatchSink`` writes one partition per batch holding that batch's
  contribution; the result is merged from all partitions when it is read.

Replaying a batch rewrites the same partitions with the same rows.

Progress lives in the stream's checkpoint; history and output live under the
shared folder, so a restarted query on any machine resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
DAY = "_day"
BATCH = "_batch"
LIVE = "_live"


def entity_bucket(key: Column, buckets: int) -> Column:
    """Stable bucket in 0..buckets-1 of an entity key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _overwrite_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


class DayRecomputeSink:
    """foreachBatch sink: keep history by day and recompute only the days a batch can change.

    ``compute`` turns history rows into result rows; ``time`` and ``result_time`` name the columns
    that give a row of either its day. Two rows at most ``reach_days`` apart may affect each
    other's results: so a late row changes results up to that many days after its own, and those
    need as many days of history before them.
    """

    def __init__(self, history_path: str, output_path: str, compute: Callable[[DataFrame], DataFrame],
                 time: str = "transaction_timestamp", result_time: str | None = None, reach_days: int = 0):
        self.history_path = history_path
        self.output_path = output_path
        self.compute = compute
        self.time = time
        self.result_time = result_time or time
        self.reach_days = reach_days

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = [r[0] for r in batch.select(self._day(self.time)).distinct().collect()]
        if touched:
            rows = self._by_day(batch, self.time).withColumn(BATCH, F.lit(batch_id).cast("long"))
            _overwrite_partitions(rows, self.history_path, DAY, BATCH)
        self.recompute(batch.sparkSession, touched)

    def recompute(self, spark: SparkSession, touched: list[dt.date]) -> None:
        """Replace the results that rows of the ``touched`` days can affect."""
        if not touched:
            return
        changed = sorted({d + dt.timedelta(k) for d in touched for k in range(self.reach_days + 1)})
        needed = sorted({d - dt.timedelta(k) for d in changed for k in range(self.reach_days + 1)})
        # Only the folders of these days are listed, however long the history is.
        folders = f"{self.history_path}/{DAY}={{{','.join(map(str, needed))}}}"
        history = spark.read.option("basePath", self.history_path).parquet(folders).drop(DAY, BATCH)
        result = self._by_day(self.compute(history), self.result_time).where(F.col(DAY).isin(changed))
        # A marker row per changed day makes its partition replaced also when nothing is left in it.
        marks = spark.createDataFrame([(d, False) for d in changed], f"{DAY} date, {LIVE} boolean")
        _overwrite_partitions(result.withColumn(LIVE, F.lit(True)).unionByName(marks, allowMissingColumns=True),
                              self.output_path, DAY)

    @staticmethod
    def _day(time: str) -> Column:
        """The day of a row; the first of 1970 without a time."""
        return F.coalesce(F.to_date(time), F.lit(dt.date(1970, 1, 1))).alias(DAY)

    def _by_day(self, rows: DataFrame, time: str) -> DataFrame:
        """Rows with their day, dealt so that large days are split over tasks and small ones share one."""
        return rows.withColumn(DAY, self._day(time)).hint("rebalance", F.col(DAY))


class BucketRecomputeSink:
    """foreachBatch sink: keep history per entity bucket and recompute touched buckets.

    ``key`` gives each input row its entity (e.g. the customer); ``compute``
    turns the history rows of some buckets into result rows, and ``result_key``
    (default ``key``) gives a result row the same entity, so its bucket can be
    derived again.
    """

    def __init__(self, history_path: str, output_path: str, key: Callable[[], Column],
                 compute: Callable[[DataFrame], DataFrame], buckets: int = 64,
                 result_key: Callable[[], Column] | None = None):
        self.history_path = history_path
        self.output_path = output_path
        self.key = key
        self.result_key = result_key or key
        self.compute = compute
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BUCKET, entity_bucket(self.key(), self.buckets)).withColumn(
            BATCH, F.lit(batch_id).cast("long"))
        rows = rows.persist()
        try:
            # The touched buckets are at most ``buckets`` small integers.
            touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            if not touched:
                return
            _overwrite_partitions(rows, self.history_path, BUCKET, BATCH)
        finally:
            rows.unpersist()
        spark = batch.sparkSession
        history = (spark.read.parquet(self.history_path)
                   .where(F.col(BUCKET).isin(touched)).drop(BUCKET, BATCH))
        result = self.compute(history)
        result = result.withColumn(BUCKET, entity_bucket(self.result_key(), self.buckets))
        # A marker row per touched bucket makes its partition replaced also when nothing is left in it.
        marks = spark.createDataFrame([(b, False) for b in touched], f"{BUCKET} int, {LIVE} boolean")
        _overwrite_partitions(result.withColumn(LIVE, F.lit(True))
                              .unionByName(marks, allowMissingColumns=True), self.output_path, BUCKET)


class PartitionPerBatchSink:
    """foreachBatch sink: write each batch's contribution into its own partition.

    A replayed batch overwrites its own partition with the same rows. The result is what merging all
    partitions gives, so contributions must merge the same way in any order.
    """

    def __init__(self, output_path: str, contribute: Callable[[DataFrame], DataFrame]):
        self.output_path = output_path
        self.contribute = contribute

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _overwrite_partitions(self.contribute(batch).withColumn(BATCH, F.lit(batch_id)),
                              self.output_path, BATCH)
