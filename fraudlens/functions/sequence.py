"""Per-entity sequence helpers that stay parallel when one entity is very busy.

Detectors look at a customer's (or an account's) transactions in time order:
"the rows within five minutes before this one", "the row right before this
one", "the mean of all earlier amounts". A plain window partitioned by the
entity puts all of one entity's rows into one task, so a single hot customer
holding a large share of the data would stall the job. These helpers cut each
entity's timeline into fixed time buckets and partition by (entity, bucket):

* ``lookback_buckets`` copies the rows that fall within the look-back span of
  the next bucket's start into that bucket as context rows, so bounded
  look-back windows are complete inside each (entity, bucket) partition.
* ``window_totals`` gives counts and sums over a look-back window as running
  totals minus the totals of all rows before the window, and
  ``window_distinct_counts`` counts distinct values as overlapping intervals;
  both only sort, so a dense window costs no more than a sparse one.
* ``prior_totals`` and ``previous_row`` carry unbounded history across
  buckets: one row per (entity, bucket) is scanned in bucket order, so the
  scan's size is bounded by the number of buckets, not rows.

Rows are ordered by (micros, id); ``id`` breaks ties between equal times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS = 1_000_000
DEFAULT_BUCKET_SECONDS = 6 * 3600
BUCKET = "_bucket"
CONTEXT = "_context"


def bucket_of(micros: Column, bucket_seconds: int) -> Column:
    """Floor of micros / bucket length, exact in integers (also before 1970)."""
    size = F.lit(bucket_seconds * MICROS)
    return F.call_function("div", micros - F.pmod(micros, size), size)


def lookback_buckets(df: DataFrame, micros: str, lookback_seconds: int,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Assign rows to time buckets, adding context copies for look-back windows.

    Every row appears once in its own bucket with ``_context`` false. A row is
    also copied, with ``_context`` true, into each later bucket whose start lies
    within ``lookback_seconds`` after it. Windows partitioned by
    (entity, ``_bucket``) then see all rows of a look-back span; results are
    kept for the non-context rows only.
    """
    m = F.col(micros)
    own = bucket_of(m, bucket_seconds)
    last = bucket_of(m + F.lit(lookback_seconds * MICROS), bucket_seconds)
    return (df.withColumn("_own_bucket", own)
            .withColumn(BUCKET, F.explode(F.sequence(own, last)))
            .withColumn(CONTEXT, F.col(BUCKET) != F.col("_own_bucket"))
            .drop("_own_bucket"))


def prior_totals(df: DataFrame, key: str, micros: str, id_col: str,
                 sums: dict[str, Column], bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                 count_name: str = "prior_count") -> DataFrame:
    """Add, per row, the count and the sums of ``sums`` over the key's strictly earlier rows.

    NULL values add nothing to a sum; a sum over no values is 0 (or NULL when
    the expression's type has no zero, which callers avoid).
    """
    names = list(sums)
    rows = df.withColumn(BUCKET, bucket_of(F.col(micros), bucket_seconds))
    for name in names:
        rows = rows.withColumn("_v_" + name, sums[name])
    per_bucket = rows.groupBy(key, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum("_v_" + n).alias("_s_" + n) for n in names])
    before = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        key, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_cn"),
        *[F.sum("_s_" + n).over(before).alias("_c_" + n) for n in names])
    within = (Window.partitionBy(key, BUCKET).orderBy(micros, id_col)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = rows.join(carried, [key, BUCKET], "inner")
    out = out.withColumn(count_name, (F.col("_cn") + F.count(F.lit(1)).over(within)).cast("long"))
    for n in names:
        inside = F.sum("_v_" + n).over(within)
        out = out.withColumn(n, F.coalesce(F.col("_c_" + n) + F.coalesce(inside, F.lit(0)),
                                           inside, F.col("_c_" + n), F.lit(0)))
    drop = [BUCKET, "_cn"] + ["_v_" + n for n in names] + ["_c_" + n for n in names]
    return out.drop(*drop)


def previous_row(df: DataFrame, key: str, micros: str, id_col: str, payload: list[str],
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, name: str = "prev") -> DataFrame:
    """Add struct ``name`` holding (m, id, *payload) of the key's previous row, NULL for the first.

    Only the first row of each time bucket needs a row of an earlier bucket, so only those rows go on
    to the pass over the whole key.
    """
    fields = {"m": micros, "id": id_col, **{p: p for p in payload}}
    within = Window.partitionBy(key, BUCKET).orderBy(micros, id_col)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Field by field, so that both branches below read one shuffle of plain rows.
    rows = df.withColumn(BUCKET, bucket_of(F.col(micros), bucket_seconds)).select(
        "*", F.struct(*[F.lag(c).over(within).alias(f) for f, c in fields.items()]).alias(name),
        F.struct(*[F.last(c).over(whole).alias(f) for f, c in fields.items()]).alias("_last"))
    begins = F.col(name).m.isNull()
    carried = F.lag("_last").over(Window.partitionBy(key).orderBy(BUCKET))
    return (rows.where(~begins).unionByName(rows.where(begins).withColumn(name, carried))
            .where(F.col(key).isNotNull() & F.col(micros).isNotNull()).drop(BUCKET, "_last"))


def window_totals(rows: DataFrame, keys: list[str], micros: str, id_col: str,
                  lookback_seconds: int, sums: dict[str, Column] | None = None,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  count_name: str = "window_count") -> DataFrame:
    """``rows`` with the count (and sums) over the window ending at each row.

    The window of row t holds the rows u of the same ``keys`` with
    t.time - span <= u.time and u not after t in (time, id) order. Each total is
    a running total at t minus the total of the rows before t.time - span. Both
    frames only grow as t moves on, so the cost does not depend on how many rows
    a window holds, and one shuffle and one sort serve both.
    """
    sums = sums or {}
    span = lookback_seconds * MICROS
    b = lookback_buckets(rows, micros, lookback_seconds, max(bucket_seconds, lookback_seconds))
    entity = Window.partitionBy(*keys, BUCKET)
    upto = entity.orderBy(micros, id_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = entity.orderBy(micros).rangeBetween(Window.unboundedPreceding, -span - 1)
    one = F.count(F.lit(1))
    totals = b.select("*", (one.over(upto) - one.over(before)).alias(count_name), *[
        (F.sum(v).over(upto) - F.coalesce(F.sum(v).over(before), F.lit(0))).alias(n) for n, v in sums.items()])
    return totals.where(~F.col(CONTEXT)).drop(BUCKET, CONTEXT)


def window_distinct_counts(rows: DataFrame, keys: list[str], value: Column, micros: str,
                           id_col: str, lookback_seconds: int,
                           bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                           count_name: str = "distinct_count") -> DataFrame:
    """Per row: number of distinct ``value`` among the rows of the window ending at it.

    A row v is the first occurrence of its value inside the window of t exactly
    when t lies in an interval that opens at v (or, if v's previous same-value
    row p exists, just after p leaves the window: p.time + span) and closes
    ``span`` after v. The distinct count at t is the number of intervals
    covering t: a running sum of +1 / -1 events in time order, computed per
    (keys, time bucket) with only sorting, whatever the window density.
    Returns ``id_col`` and the count, one row per input row (NULL values are
    not counted).
    """
    span = lookback_seconds * MICROS
    size = max(bucket_seconds, lookback_seconds) * MICROS
    base = rows.select(*keys, F.col(micros).alias("_t"), F.col(id_col).alias("_id"),
                       value.alias("_val"))
    # Only a previous same-value row inside the look-back span matters, and the
    # context rows of each bucket hold all of those: a lag per (keys, value, bucket).
    valued = lookback_buckets(base.where(F.col("_val").isNotNull()), "_t", lookback_seconds,
                              max(bucket_seconds, lookback_seconds))
    same_value = Window.partitionBy(*keys, "_val", BUCKET).orderBy("_t", "_id")
    prev = (valued.withColumn("_pt", F.lag("_t").over(same_value))
            .where(~F.col(CONTEXT)).drop(BUCKET, CONTEXT))
    after_prev = F.col("_pt") + F.lit(span + 1)
    use_prev = F.col("_pt").isNotNull() & (after_prev > F.col("_t"))
    intervals = prev.select(
        *keys,
        F.when(use_prev, after_prev).otherwise(F.col("_t")).alias("_s"),
        F.when(use_prev, F.lit("")).otherwise(F.col("_id")).alias("_sid"),
        (F.col("_t") + F.lit(span + 1)).alias("_e"))
    bucket_len = F.lit(size)

    def bucket(c: Column) -> Column:
        return F.call_function("div", c - F.pmod(c, bucket_len), bucket_len)

    spread = intervals.withColumn(BUCKET, F.explode(F.sequence(bucket(F.col("_s")),
                                                               bucket(F.col("_e") - 1))))
    start_key = F.when(F.col("_s") >= F.col(BUCKET) * bucket_len,
                       F.struct(F.col("_s").alias("t"), F.col("_sid").alias("i"))).otherwise(
        F.struct((F.col(BUCKET) * bucket_len).alias("t"), F.lit("").alias("i")))
    opens = spread.select(*keys, BUCKET, start_key.t.alias("_t"), start_key.i.alias("_i"),
                          F.lit(0).alias("_kind"), F.lit(1).alias("_d"),
                          F.lit(None).cast("string").alias("_q"))
    closes = spread.select(*keys, BUCKET, F.col("_e").alias("_t"), F.lit("").alias("_i"),
                           F.lit(0).alias("_kind"), F.lit(-1).alias("_d"),
                           F.lit(None).cast("string").alias("_q"))
    queries = base.select(*keys, bucket(F.col("_t")).alias(BUCKET), "_t", F.col("_id").alias("_i"),
                          F.lit(1).alias("_kind"), F.lit(0).alias("_d"), F.col("_id").alias("_q"))
    sweep = (Window.partitionBy(*keys, BUCKET).orderBy("_t", "_i", "_kind")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = opens.unionByName(closes).unionByName(queries)
    return (events.select("_kind", "_q", F.sum("_d").over(sweep).alias(count_name))
            .where(F.col("_kind") == 1)
            .select(F.col("_q").alias(id_col), F.col(count_name).cast("long").alias(count_name)))


def window_values(rows: DataFrame, keys: list[str], value: Column, micros: str, id_col: str,
                  lookback_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                  name: str = "values", targets: DataFrame | None = None) -> DataFrame:
    """Per row: the sorted distinct non-NULL ``value`` of the window ending at it.

    A row u makes its value present in the windows of rows from u up to
    u.time + span. Per (keys, value), occurrences closer than the span merge
    into runs whose coverage is one interval; pieces are built inside
    (keys, value, time bucket) partitions with context rows, using only a lag
    and a running sum. Each row then meets the pieces covering it through a
    join on span-long buckets: pieces of one value are disjoint and at least a
    span long, so a row meets at most two per value, whatever the density.
    ``value`` may also be an array, giving a row several values. Returns
    ``id_col`` and the array, for every input row (or only for the rows of
    ``targets``, a subset of ``rows`` with the same columns).
    """
    span = lookback_seconds * MICROS
    base = rows.select(*keys, F.col(micros).alias("_t"), F.col(id_col).alias("_id"),
                       value.alias("_val"))
    if isinstance(base.schema["_val"].dataType, T.ArrayType):
        # Several values per row: one occurrence each.
        occurrences = base.select(*keys, "_t", "_id", F.explode("_val").alias("_val"))
    else:
        occurrences = base
    valued = lookback_buckets(occurrences.where(F.col("_val").isNotNull()), "_t", lookback_seconds,
                              max(bucket_seconds, lookback_seconds))
    order = Window.partitionBy(*keys, "_val", BUCKET).orderBy("_t", "_id")
    prev_t = F.lag("_t").over(order)
    gap = F.when(prev_t.isNull() | (F.col("_t") > prev_t + F.lit(span)), 1).otherwise(0)
    runs = valued.withColumn("_run", F.sum(gap).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = (runs.groupBy(*keys, "_val", BUCKET, "_run")
              .agg(F.min(F.struct("_t", "_id")).alias("_s"), (F.max("_t") + F.lit(span)).alias("_e")))
    grid = pieces.withColumn("_g", F.explode(F.sequence(
        bucket_of(F.col("_s._t"), lookback_seconds), bucket_of(F.col("_e"), lookback_seconds))))
    asked = base if targets is None else targets.select(
        *keys, F.col(micros).alias("_t"), F.col(id_col).alias("_id"))
    queries = asked.select(*keys, "_t", "_id", bucket_of(F.col("_t"), lookback_seconds).alias("_g"))
    q, p = queries.alias("q"), grid.alias("p")
    cond = [F.col(f"q.{k}") == F.col(f"p.{k}") for k in keys] + [
        F.col("q._g") == F.col("p._g"),
        (F.col("p._s._t") < F.col("q._t"))
        | ((F.col("p._s._t") == F.col("q._t")) & (F.col("p._s._id") <= F.col("q._id"))),
        F.col("q._t") <= F.col("p._e")]
    found = (q.join(p, cond).groupBy(F.col("q._id").alias("_id"))
             .agg(F.array_sort(F.collect_set(F.col("p._val"))).alias(name)))
    return (asked.select("_id").join(found, "_id", "left")
            .select(F.col("_id").alias(id_col),
                    F.coalesce(F.col(name), F.array().cast(found.schema[name].dataType)).alias(name)))


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared
    checkpoint folder, for inputs that several window passes read."""
    from fraudlens.sources.storage import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
