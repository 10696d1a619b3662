"""Shard a table on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import math
from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table

CELLS = 1 << 14
VIRTUAL_NODES = 64


def ring(shards: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in clockwise order. Nodes of earlier shards stay
    where they are when a shard is added."""
    owner: dict[int, int] = {}
    for shard in range(shards):
        for node in range(VIRTUAL_NODES):
            cell = crc32(f"shard {shard} node {node}".encode()) % CELLS
            while cell in owner:
                cell = (cell + 1) % CELLS
            owner[cell] = shard
    return sorted(owner.items())


def place_cells(counts: dict[int, int], shards: int,
                slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Split the rows of every ring cell over shards with bounded loads.

    Cells arrive in a fixed pseudo-random order. The rows of a cell go to the next virtual node
    clockwise; rows that find its shard full continue to the next node. A shard takes at most
    its even share of the rows times (1 + ``slack``); with no slack the loads differ by at most
    one row. Returns (cell, first row, end row, shard, slot of the first row).
    """
    total = sum(counts.values())
    if slack:
        room = [math.ceil(total / shards * (1 + slack))] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    nodes, used, parts = ring(shards), [0] * shards, []
    cells = [cell for cell, _ in nodes]
    for cell in sorted(counts, key=lambda c: (crc32(str(c).encode()), c)):
        row, at = 0, bisect_left(cells, cell)
        while row < counts[cell]:
            shard = nodes[at % len(nodes)][1]
            take = min(counts[cell] - row, room[shard] - used[shard])
            if take:
                parts.append((cell, row, row + take, shard, used[shard]))
                row, used[shard] = row + take, used[shard] + take
            at += 1
    return parts


def shard_rows(rows: DataFrame, keys: list[str], shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 in each shard) to every row.

    ``keys`` place a row on the ring; they should tell rows apart, since rows equal in all of
    them are numbered in one task. Nulls count as a value. Only the row counts of the ring's
    cells, at most 16,384 numbers whatever the table's size, pass the driver, and the table of
    cell parts that is broadcast has at most that many rows plus one for each shard.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("_cell", F.pmod(F.xxhash64(*keys), F.lit(CELLS)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    parts = spark.createDataFrame(
        place_cells(counts, shards, slack),
        "_cell int, _first long, _end long, shard int, _slot long")
    numbered = placed.withColumn("_row", F.row_number().over(
        Window.partitionBy("_cell").orderBy(*keys)).cast("long") - 1)
    inside = (F.col("_row") >= F.col("_first")) & (F.col("_row") < F.col("_end"))
    return (numbered.join(F.broadcast(parts), "_cell").filter(inside)
            .withColumn("slot", F.col("_slot") + F.col("_row") - F.col("_first"))
            .drop("_cell", "_first", "_end", "_slot", "_row"))


def shard_documents(spark: SparkSession, path: str, shards: int = 16) -> DataFrame:
    """Spread all documents over shards whose row counts differ by at most one.

    ``size`` is the text's UTF-8 length plus one (one for a null text), ``text_crc32`` the
    checksum of its bytes (of no bytes for null). ``law`` names what holds: equal ``rows``.
    Overflow moves older rows when a shard is added, so ``grown_shard`` is null.
    """
    docs = corpus_table(spark, path, "documents")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return shard_rows(rows, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
