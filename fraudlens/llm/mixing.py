"""Mix sources to target weights along a curriculum whose weights change during training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import WORD, corpus_table

WEIGHTS = (1.0, 2.0, 3.0)
#: How much a source's share grows over the training, by weight: from 1 - r to 1 + r times its mean.
RAMPS = (-0.5, 0.0, 0.5)
MAX_REPEATS = 3
LANES = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   ramps: tuple[float, ...] = RAMPS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words each source contributes, from a table (source, source_size) with a row per source.

    Sources in code-point order, null last, take the weights in turn and share all words by
    weight. No source gives more than ``max_repeats`` times its words; what it leaves is shared
    again by weight among the others. The windows have one row per source, not per document.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (turn + 1).cast("int"))
    rows = (sizes.select("source", "source_size", pick(weights).alias("weight"),
                         pick(ramps).alias("ramp"))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("full_at", F.col("cap") / F.col("weight")))
    # With sources that fill up first taken at their cap, the rest share by weight; the largest
    # such level is the one at which no source is above its cap.
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    share = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (rows.withColumn("level", left / share)
            .withColumn("target", F.least("cap", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_size", "target", "ramp"))


def plan_mix(docs: DataFrame, carry: list[str], text_col: str = "text", source_col: str = "source",
             id_col: str = "doc_id", **mix) -> DataFrame:
    """How often the mix takes every document.

    Returns ``row`` (a struct of the ``carry`` columns), ``size`` in words (0 for null),
    ``source_size``, ``target``, ``ramp``, ``copies`` (0 to ``max_repeats``) and ``offset``, the
    words before the document in its source's fixed shuffled order. A source repeats as a whole
    until less than one pass is left; documents whose middle lies in that rest come once more.
    A source without any word gives each of its documents once.

    Running sums are built from lanes of a source, so no source is ordered in one task.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*carry).alias("row"), F.col(source_col).alias("source"),
                       F.xxhash64(id_col).alias("draw"), size.alias("size"))
    rows = rows.withColumn("lane", F.pmod("draw", F.lit(LANES)))
    lanes = rows.groupBy("source", "lane").agg(F.sum("size").alias("lane_size"))
    targets = source_targets(lanes.groupBy("source").agg(F.sum("lane_size").alias("source_size")),
                             **mix)
    earlier = (Window.partitionBy("source").orderBy("lane")
               .rowsBetween(Window.unboundedPreceding, -1))
    lanes = lanes.select("source", "lane",
                         F.coalesce(F.sum("lane_size").over(earlier), F.lit(0)).alias("start"))
    lanes = lanes.alias("l").join(targets.alias("t"), F.col("l.source").eqNullSafe(F.col("t.source")))
    lanes = lanes.select("l.source", "lane", "start", "source_size", "target", "ramp")
    before = (Window.partitionBy("source", "lane").orderBy("draw", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
    same = F.col("r.source").eqNullSafe(F.col("l.source")) & (F.col("r.lane") == F.col("l.lane"))
    passes = F.col("target") / F.col("source_size")
    middle = (F.col("offset") + F.col("size") / 2) / F.col("source_size")
    copies = F.floor(passes) + F.when(middle < passes - F.floor(passes), 1).otherwise(0)
    return (rows.alias("r").join(lanes.alias("l"), same)
            .withColumn("offset", F.col("start") + F.col("within"))
            .withColumn("copies", F.when(F.col("source_size") == 0, 1).otherwise(copies).cast("int"))
            .select("row", "size", "source_size", "target", "ramp", "copies", "offset"))


def training_position(copy):
    """Where in the training, from 0 to 1, a copy of a planned document comes.

    A source's share of the mix at time t is 1 + ramp * (2 t - 1) times its mean share. The
    integral of that is the part of its words used by time t; its inverse gives the position.
    """
    used = F.coalesce(F.try_divide(copy * F.col("source_size") + F.col("offset") + F.col("size") / 2,
                                   F.col("target")), F.lit(0.5))
    start = 1 - F.col("ramp")
    return 2 * used / (start + F.sqrt(start * start + 4 * F.col("ramp") * used))


def curriculum(docs: DataFrame, **mix) -> DataFrame:
    """The mixed training set: each document as often as the mix takes it, all columns kept,
    range-sorted by ``training_position``, which is added from 0 to 1 since files do not keep the
    order of their rows when they are read in parallel."""
    plan = plan_mix(docs, docs.columns, **mix).filter("copies > 0")
    copies = plan.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return (copies.select("row.*", training_position(F.col("copy")).alias("training_position"))
            .orderBy("training_position"))


def document_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, in training order.

    ``taken`` counts repeats; ``first_position`` is null for documents the mix leaves out.
    """
    plan = plan_mix(corpus_table(spark, path, "documents"), ["doc_id"])
    first = F.when(F.col("copies") > 0, training_position(F.lit(0)))
    return plan.select("row.doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"),
                       first.alias("first_position")).orderBy(F.col("first_position").asc_nulls_last())
