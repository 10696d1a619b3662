"""Column types, time arithmetic and stored stream results on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from fraudlens.functions.expressions import rate_pct, ts_micros
from fraudlens.sources import catalog
from fraudlens.streaming.sinks import LIVE, BucketRecomputeSink


def test_rates_have_one_declared_type(spark):
    row = spark.range(1).select(F.lit(1).alias("n"), F.lit(3).alias("d"))
    types = dict(row.select(rate_pct("n", "d").alias("a"), rate_pct("n", "d", 4).alias("b")).dtypes)
    assert types == {"a": "decimal(10,2)", "b": "decimal(10,4)"}


def test_microseconds_ignore_the_session_zone(spark):
    # 02:30 on this day does not exist in New York.
    rows = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00.25' AS t")
    want = (dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows.select(ts_micros("t")).first()[0] == want + 250_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_late_row_can_clear_a_stored_result(spark, tmp_path):
    sink = BucketRecomputeSink(str(tmp_path / "history"), str(tmp_path / "out"), lambda: F.col("k"),
                               lambda rows: rows.groupBy("k").count().where("count = 1"), buckets=4)
    live = lambda: spark.read.parquet(str(tmp_path / "out")).where(LIVE).count()
    batch = lambda v: spark.createDataFrame([("a", v)], "k string, v int")
    sink(batch(1), 0)
    assert live() == 1
    sink(batch(2), 1)
    assert live() == 0


def test_permanent_views_are_listed_as_views(spark):
    catalog.create_namespace(spark, "listed_objects")
    spark.sql("CREATE OR REPLACE VIEW listed_objects.one AS SELECT 1 AS x")
    kinds = {r.name: r.kind for r in catalog.list_objects(spark, "listed_objects").collect()}
    spark.sql("DROP DATABASE listed_objects CASCADE")
    assert kinds["one"] == "VIEW"
