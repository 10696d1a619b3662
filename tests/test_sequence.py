"""The time-bucketed sequence helpers against brute force on small made-up rows."""

import random
import re

from pyspark.sql import functions as F

from fraudlens.functions.sequence import (previous_row, prior_totals, window_distinct_counts,
                                          window_totals)

MICROS = 1_000_000


def _rows(seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(400):
        key = rnd.choice(["k1", "k1", "k1", "k2", "k3"])  # k1 is a hot key
        # Whole seconds around bucket edges, with repeated times and exact 300 s gaps.
        t = rnd.choice([0, 300, 600, 3599, 3600, 3900, 7200]) + rnd.randint(0, 3) * 300
        out.append((key, t * MICROS, f"id{i:04d}", rnd.randint(0, 50)))
    return out


def _brute_window(rows, span):
    res = {}
    for k, t, i, v in rows:
        members = [(t2, i2, v2) for k2, t2, i2, v2 in rows
                   if k2 == k and t - span * MICROS <= t2 and (t2, i2) <= (t, i)]
        res[i] = (len(members), sum(v2 for _, _, v2 in members))
    return res


def test_window_totals_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, m long, id string, v long")
    for bucket in (600, 3600, 21600):
        got = {r.id: (r.window_count, r.s) for r in window_totals(
            df, ["k"], "m", "id", 300, {"s": F.col("v")}, bucket_seconds=bucket).collect()}
        assert got == _brute_window(rows, 300)


def test_prior_totals_and_previous_row(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "k string, m long, id string, v long")
    got = {r.id: (r.prior_count, r.s) for r in
           prior_totals(df, "k", "m", "id", {"s": F.col("v")}, bucket_seconds=600).collect()}
    prev = {r.id: (r.prev.id if r.prev else None) for r in
            previous_row(df, "k", "m", "id", ["v"], bucket_seconds=600).collect()}
    for k, t, i, v in rows:
        earlier = sorted((t2, i2, v2) for k2, t2, i2, v2 in rows if k2 == k and (t2, i2) < (t, i))
        assert got[i] == (len(earlier), sum(x[2] for x in earlier))
        assert prev[i] == (earlier[-1][1] if earlier else None)


def test_window_distinct_counts_match_brute_force(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "k string, m long, id string, v long")
    want = {}
    for k, t, i, v in rows:
        members = {v2 % 4 for k2, t2, i2, v2 in rows
                   if k2 == k and t - 300 * MICROS <= t2 and (t2, i2) <= (t, i)}
        want[i] = len(members)
    for bucket in (300, 600, 21600):
        got = {r.id: r.n for r in window_distinct_counts(
            df, ["k"], F.col("v") % 4, "m", "id", 300, bucket_seconds=bucket, count_name="n").collect()}
        assert got == want, bucket


def test_window_values_match_brute_force(spark):
    from fraudlens.functions.sequence import window_values
    rows = _rows(13)
    df = spark.createDataFrame(rows, "k string, m long, id string, v long")
    want = {}
    for k, t, i, v in rows:
        want[i] = sorted({str(v2 % 3) for k2, t2, i2, v2 in rows
                          if k2 == k and t - 300 * MICROS <= t2 and (t2, i2) <= (t, i) and v2 % 5})
    for bucket in (300, 600, 21600):
        value = F.when(F.col("v") % 5 != 0, (F.col("v") % 3).cast("string"))
        got = {r.id: r.vals for r in window_values(df, ["k"], value, "m", "id", 300,
                                                   bucket_seconds=bucket, name="vals").collect()}
        assert got == want, bucket


def _finished_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_rows_are_shuffled_once_for_windows_and_twice_for_the_previous_row(spark):
    df = spark.createDataFrame(_rows(), "k string, m long, id string, v long")
    windows = _finished_plan(window_totals(df, ["k"], "m", "id", 300, {"s": F.col("v")}))
    assert len(re.findall("[-:] Exchange ", windows)) == 1 and "Union" not in windows
    before = _finished_plan(previous_row(df, "k", "m", "id", ["v"], bucket_seconds=600))
    assert len(re.findall("[-:] Exchange ", before)) == 2


def test_rows_without_key_or_time(spark):
    df = spark.createDataFrame([("a", None, "untimed", 7), ("a", 10, "x", None), ("a", 10 ** 12, "y", 2),
                                ("b", 5, "alone", 1), (None, 5, "nobody", 3)], "k string, m long, id string, v long")
    found = {r.id: r.prev and tuple(r.prev) for r in previous_row(df, "k", "m", "id", ["v"]).collect()}
    assert found == {"x": (None, "untimed", 7), "y": (10, "x", None), "alone": None}
    totals = window_totals(df, ["k"], "m", "id", 300, {"s": F.col("v")})
    assert totals.columns == ["k", "m", "id", "v", "window_count", "s"]
    assert {r.id: (r.window_count, r.s) for r in totals.collect()} == {
        "x": (1, None), "y": (1, 2), "alone": (1, 1), "nobody": (1, 3)}
