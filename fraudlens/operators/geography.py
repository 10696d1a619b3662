"""Geographic anomaly detection: country hops, impossible travel, new countries.

All three work on a customer's distinct transactions ordered by
(transaction_timestamp, transaction_id):

* country hops are pairs within an hour in different countries, found by an
  interval join on (customer, time bucket) rather than by pairing all rows;
* impossible travel compares each located transaction with the previous one,
  whose position is carried across time buckets;
* a new country is the first transaction of a (customer, country), found by
  an aggregate, not by a window over the customer's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.expressions import haversine_km, ts_micros
from fraudlens.functions.model import customer_transactions
from fraudlens.functions.sequence import (BUCKET, CONTEXT, DEFAULT_BUCKET_SECONDS, MICROS,
                                          bucket_of, lookback_buckets, previous_row)
from fraudlens.functions.sqltext import distinct_txns_cte


def _customer_rows(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    return (customer_transactions(txns, accounts)
            .select("transaction_id", "customer_id", "transaction_timestamp", "location_country",
                    "latitude", "longitude")
            .withColumn("_m", ts_micros("transaction_timestamp")))


# -------- country_hops
def country_hops(txns: DataFrame, accounts: DataFrame, seconds: int = 3600,
                 bucket_seconds: int | None = None) -> DataFrame:
    """Every pair (a, b) of one customer's transactions, a before b, at most ``seconds``
    apart, with different non-NULL countries."""
    size = bucket_seconds or seconds
    rows = _customer_rows(txns, accounts).where(F.col("location_country").isNotNull()).select(
        "transaction_id", "customer_id", "location_country", "_m")
    earlier = lookback_buckets(rows, "_m", seconds, max(size, seconds)).drop(CONTEXT)
    # Only stretches of time with two countries can hold a hop.
    mixed = (earlier.groupBy("customer_id", BUCKET)
             .agg(F.min("location_country").alias("_low"), F.max("location_country").alias("_high"))
             .where("_low < _high").select("customer_id", BUCKET))
    earlier = earlier.join(mixed, ["customer_id", BUCKET], "left_semi")
    later = rows.withColumn(BUCKET, bucket_of(F.col("_m"), max(size, seconds)))
    a, b = earlier.alias("a"), later.alias("b")
    cond = [F.col("a.customer_id") == F.col("b.customer_id"),
            F.col("a." + BUCKET) == F.col("b." + BUCKET),
            F.col("b._m") - F.col("a._m") <= F.lit(seconds * MICROS),
            (F.col("a._m") < F.col("b._m"))
            | ((F.col("a._m") == F.col("b._m"))
               & (F.col("a.transaction_id") < F.col("b.transaction_id"))),
            F.col("a.location_country") != F.col("b.location_country")]
    return a.join(b, cond).select(
        F.col("a.transaction_id").alias("first_id"), F.col("b.transaction_id").alias("second_id"),
        F.col("b.customer_id").alias("customer_id"),
        F.col("a.location_country").alias("first_country"),
        F.col("b.location_country").alias("second_country"),
        F.call_function("div", F.col("b._m") - F.col("a._m"), F.lit(MICROS)).alias("seconds_apart"))


COUNTRY_HOPS_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT t.transaction_id, a.customer_id, t.transaction_timestamp AS ts, t.location_country AS c
      FROM dt t JOIN accounts a ON t.account_id = a.account_id
      WHERE a.customer_id IS NOT NULL AND t.location_country IS NOT NULL)
SELECT x.transaction_id AS first_id, y.transaction_id AS second_id, y.customer_id,
  x.c AS first_country, y.c AS second_country,
  CAST((epoch_us(y.ts) - epoch_us(x.ts)) // 1000000 AS BIGINT) AS seconds_apart
FROM r x JOIN r y ON x.customer_id = y.customer_id
  AND (x.ts < y.ts OR (x.ts = y.ts AND x.transaction_id < y.transaction_id))
  AND y.ts <= x.ts + INTERVAL 3600 SECOND AND x.c <> y.c
"""


# -------- impossible_travel
def impossible_travel(txns: DataFrame, accounts: DataFrame, kmh: float = 900,
                      min_km: float = 100,
                      bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                      customer_rows: DataFrame | None = None) -> DataFrame:
    """Distance and time from each located transaction's predecessor; flags travel faster
    than ``kmh`` over more than ``min_km`` (any such distance at zero elapsed time).

    ``customer_rows`` may supply the distinct transactions with their customer
    already attached (as ``_customer_rows`` builds them) to avoid rebuilding them.
    """
    source = customer_rows if customer_rows is not None else _customer_rows(txns, accounts)
    rows = (source
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .select("transaction_id", "customer_id", "latitude", "longitude", "_m"))
    prev = previous_row(rows, "customer_id", "_m", "transaction_id", ["latitude", "longitude"],
                        bucket_seconds).where(F.col("prev").isNotNull())
    km = F.round(haversine_km(F.col("prev.latitude"), F.col("prev.longitude"),
                              F.col("latitude"), F.col("longitude")), 3)
    elapsed = F.col("_m") - F.col("prev.m")
    hours = elapsed.cast("double") / F.lit(3600.0 * MICROS)
    return prev.select(
        "transaction_id", F.col("prev.id").alias("prev_transaction_id"), "customer_id",
        km.alias("distance_km"),
        F.call_function("div", elapsed, F.lit(MICROS)).alias("seconds_apart"),
        ((km > F.lit(float(min_km))) & (km > F.lit(float(kmh)) * hours)).alias("flagged"))


def _haversine_sql(lat1, lon1, lat2, lon2) -> str:
    return (f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {distinct_txns_cte()},
r AS (SELECT t.transaction_id, a.customer_id, t.transaction_timestamp AS ts,
        CAST(t.latitude AS DOUBLE) AS lat, CAST(t.longitude AS DOUBLE) AS lon
      FROM dt t JOIN accounts a ON t.account_id = a.account_id
      WHERE a.customer_id IS NOT NULL AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL),
p AS (SELECT *, LAG(transaction_id) OVER w AS pid, LAG(ts) OVER w AS pts, LAG(lat) OVER w AS plat,
        LAG(lon) OVER w AS plon
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY ts, transaction_id)),
d AS (SELECT *, round({_haversine_sql("plat", "plon", "lat", "lon")}, 3) AS km,
        epoch_us(ts) - epoch_us(pts) AS us FROM p WHERE pid IS NOT NULL)
SELECT transaction_id, pid AS prev_transaction_id, customer_id, km AS distance_km,
  CAST(us // 1000000 AS BIGINT) AS seconds_apart,
  km > 100 AND km > 900 * (us / 3600000000.0) AS flagged
FROM d
"""


# -------- first_seen_country_ids
def first_seen_country_ids(rows: DataFrame) -> DataFrame:
    """Transaction ids that bring a country new to their customer (not the customer's first
    located transaction). ``rows`` holds transaction_id, customer_id, location_country, _m."""
    located = rows.where(F.col("location_country").isNotNull())
    first = F.min(F.struct("_m", "transaction_id")).alias("f")
    per_country = (located.groupBy("customer_id", "location_country").agg(first)
                   .select(F.col("f.transaction_id").alias("transaction_id")))
    per_customer = (located.groupBy("customer_id").agg(first)
                    .select(F.col("f.transaction_id").alias("transaction_id")))
    return per_country.join(per_customer, "transaction_id", "left_anti")


def hop_flags(rows: DataFrame, seconds: int = 3600,
              bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per row of ``rows`` (transaction_id, customer_id, location_country, _m): whether an
    earlier transaction of the customer within ``seconds`` has another non-NULL country.

    Among located transactions in (time, id) order, the latest earlier row in
    another country is the row just before the current run of equal countries;
    its time is carried along the run with a running ``last``. One sorted pass
    per (customer, time bucket), with context rows covering the look-back span,
    whatever the window density.
    """
    located = rows.where(F.col("location_country").isNotNull()).select(
        "transaction_id", "customer_id", "location_country", "_m")
    b = lookback_buckets(located, "_m", seconds, max(bucket_seconds, seconds))
    order = Window.partitionBy("customer_id", BUCKET).orderBy("_m", "transaction_id")
    prev_country = F.lag("location_country").over(order)
    starts_run = prev_country.isNotNull() & (prev_country != F.col("location_country"))
    marked = b.withColumn("_mark", F.when(starts_run, F.lag("_m").over(order)))
    carried = F.last("_mark", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hops = (marked.withColumn("_other", carried).where(~F.col(CONTEXT))
            .select("transaction_id",
                    (F.col("_other").isNotNull()
                     & (F.col("_other") >= F.col("_m") - F.lit(seconds * MICROS)))
                    .alias("country_hop")))
    # A row without country or time ends no hop.
    others = rows.where(F.col("location_country").isNull() | F.col("_m").isNull())
    return hops.unionByName(others.select("transaction_id", F.lit(False).alias("country_hop")))


def geo_risk_score(txns: DataFrame, accounts: DataFrame,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   customer_rows: DataFrame | None = None) -> DataFrame:
    """Geographic score per transaction: 50 impossible travel, 30 country hop, 20 new country.

    ``customer_rows`` may supply the transactions as ``_customer_rows`` builds them.
    """
    rows = customer_rows if customer_rows is not None else _customer_rows(txns, accounts)
    base = rows.select("transaction_id", "customer_id", "location_country", "_m")
    travel = (impossible_travel(txns, accounts, bucket_seconds=bucket_seconds, customer_rows=rows)
              .where(F.col("flagged")).select("transaction_id", F.lit(True).alias("_it")))
    hops = hop_flags(base, 3600, bucket_seconds)
    new = first_seen_country_ids(base).select("transaction_id", F.lit(True).alias("_nc"))
    out = (base.select("transaction_id", "customer_id")
           .join(travel, "transaction_id", "left").join(hops, "transaction_id", "left")
           .join(new, "transaction_id", "left"))
    it = F.coalesce(F.col("_it"), F.lit(False))
    hop = F.coalesce(F.col("country_hop"), F.lit(False))
    nc = F.coalesce(F.col("_nc"), F.lit(False))
    score = (F.when(it, 50).otherwise(0) + F.when(hop, 30).otherwise(0)
             + F.when(nc, 20).otherwise(0)).cast("int")
    return out.select("transaction_id", "customer_id", it.alias("impossible_travel"),
                      hop.alias("country_hop"), nc.alias("new_country"),
                      score.alias("geo_risk_score"))


GEO_RISK_SCORE_SQL = f"""
WITH it AS ({IMPOSSIBLE_TRAVEL_SQL}), ch AS ({COUNTRY_HOPS_SQL}),
{distinct_txns_cte()},
r AS (SELECT t.transaction_id, a.customer_id, t.transaction_timestamp AS ts, t.location_country AS c
      FROM dt t JOIN accounts a ON t.account_id = a.account_id WHERE a.customer_id IS NOT NULL),
nc AS (SELECT x.transaction_id FROM r x
       WHERE x.c IS NOT NULL
         AND EXISTS (SELECT 1 FROM r y WHERE y.customer_id = x.customer_id AND y.c IS NOT NULL
                     AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id < x.transaction_id)))
         AND NOT EXISTS (SELECT 1 FROM r y WHERE y.customer_id = x.customer_id AND y.c = x.c
                     AND (y.ts < x.ts OR (y.ts = x.ts AND y.transaction_id < x.transaction_id)))),
f AS (SELECT r.transaction_id, r.customer_id,
        r.transaction_id IN (SELECT transaction_id FROM it WHERE flagged) AS impossible_travel,
        r.transaction_id IN (SELECT second_id FROM ch) AS country_hop,
        r.transaction_id IN (SELECT transaction_id FROM nc) AS new_country
      FROM r)
SELECT *, CAST(CASE WHEN impossible_travel THEN 50 ELSE 0 END + CASE WHEN country_hop THEN 30 ELSE 0 END
  + CASE WHEN new_country THEN 20 ELSE 0 END AS INTEGER) AS geo_risk_score
FROM f
"""


def geo_alerts(txns: DataFrame, accounts: DataFrame, seconds: int = 3600,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions that end a country hop or a flagged impossible-travel pair; ``keep`` names
    more columns of theirs to return."""
    base = _customer_rows(txns, accounts).select("transaction_id", "customer_id",
                                                 "location_country", "_m", *keep)
    hops = hop_flags(base, seconds, bucket_seconds)
    travel = (impossible_travel(txns, accounts, bucket_seconds=bucket_seconds)
              .where(F.col("flagged")).select("transaction_id", F.lit(True).alias("_it")))
    out = (base.select("transaction_id", "customer_id", *keep).join(hops, "transaction_id", "left")
           .join(travel, "transaction_id", "left")
           .select("transaction_id", "customer_id",
                   F.coalesce("country_hop", F.lit(False)).alias("country_hop"),
                   F.coalesce("_it", F.lit(False)).alias("impossible_travel"), *keep))
    return out.where(F.col("country_hop") | F.col("impossible_travel"))
