"""Pieces the corpus operators share: words, folds of documents, stored tables and link groups."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.sources.storage import stored
from fraudlens.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A corpus table (documents, pages, embeddings, labels) of a dataset folder."""
    return spark.read.parquet(table_path(path, name))


def words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8 with A-Z in lower case; none for null."""
    return text.encode().lower().split() if text else []


def pieces(batches: Iterator[pd.DataFrame | pd.Series], rows: int = 256) -> Iterator[pd.DataFrame | pd.Series]:
    """The rows of batches in smaller ones, so that what a function makes of a batch of long texts
    is never in memory as a whole."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row falls into one of ``folds`` repeatable folds; rows without an id never do."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold,
                      F.lit(False))


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Groups of ids that links connect, as (id, component_id), the smallest id of each group.

    Every round lets each id take the smallest label among its neighbours and then that
    label's own label, so the rounds needed grow with the logarithm of a chain's length.
    Ids without a link have no row; links with a null end connect nothing.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).filter("a <> b")
    both = stored(ends.union(ends.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("m"))
                    .select(F.col("a").alias("id"), F.least("a", "m").alias("label")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("label").alias("m")))
        lower = (labels.join(near, labels.id == near.a)
                 .select("id", F.col("label").alias("old"), F.least("label", "m").alias("next")))
        jump = labels.select(F.col("id").alias("next"), F.col("label").alias("further"))
        labels = stored(lower.join(jump, "next", "left")
                        .select("id", "old", F.least("next", "further").alias("label")), "labels")
        if labels.filter("label <> old").isEmpty():
            return labels.select("id", F.col("label").alias("component_id"))
        labels = labels.select("id", "label")
