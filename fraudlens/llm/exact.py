"""Exact duplicates: group equal texts by a 128-bit fingerprint and keep one row of each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table, stored

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest",
                     fingerprint: Callable[[str], Column] = F.md5) -> DataFrame:
    """Which document stays for every set of equal texts.

    One row per input row: the id, ``keep_id`` (the smallest or largest id of the rows with
    this text), ``group_size``, ``kept`` and ``text_sha256``. Null texts count as empty. Rows
    without an id stay only when no equal text has one; rows that repeat an id count as one
    document and stay together.

    Rows are grouped by fingerprint and text, so the bytes themselves are compared, and copies
    are combined before the shuffle. The small result is then met by fingerprint alone; should
    two texts ever share a fingerprint, by fingerprint and text.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = rows.select("id", "body", F.unhex(fingerprint("body")).alias("print"))
    texts = rows.groupBy("print", "body").agg(pick("id").alias("keep_id"),
                                              F.count("*").alias("group_size"))
    columns = ["print", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")]
    groups = stored(texts.select(*columns), "exact-groups")
    key = ["print"]
    if not groups.groupBy("print").count().filter("count > 1").isEmpty():
        key, groups = ["print", "body"], texts.select(*columns, "body")
    return rows.select("id", *key).join(groups, key).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents left when one of each set of equal texts stays, with all their columns.

    Rows are told apart by id and text, so an id that repeats with another text loses nothing; of
    rows that repeat both, or share a text and have no id, one stays. Null texts count as empty.
    """
    found = stored(exact_duplicates(docs, keep=keep).select("doc_id", "text_sha256", "kept"), "exact-rows")
    gone = found.filter("NOT kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text"))
    body = F.coalesce(F.col("text"), F.lit(""))
    left = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.sha2(body, 256) == F.col("_text")), "left_anti")
    if found.filter("kept").groupBy("doc_id", "text_sha256").count().filter("count > 1").isEmpty():
        return left
    return left.withColumn("_body", body).dropDuplicates(["doc_id", "_body"]).drop("_body")


def document_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Exact duplicates among all documents; the newest (largest id) of equal texts stays."""
    return exact_duplicates(corpus_table(spark, path, "documents"), keep="largest")
