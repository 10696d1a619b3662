"""Connected components of graphs whose groups may be of any size and chains of any length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.sequence import materialise


def connected_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """(id, group_id) for every id that a link joins to another; group_id is the group's smallest id.

    Each round puts the ids in another random order, lets every id move to the first of its
    neighbours or stay, and joins ids that met into one. On average that leaves at most three
    quarters of them, whatever the graph's shape, so rounds grow with the logarithm of its size
    and all rounds together cost little more than the first. No group is ever gathered in one
    task: rounds are joins and minima that are combined before the shuffle.
    """
    def order(c: str, turn: int) -> Column:
        return F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("draw"), F.col(c).alias("id"))

    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    edges = materialise(ends.union(ends.select("b", "a")).distinct())
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        first = F.least(F.min(order("b", len(moves))), F.min(order("a", len(moves))))
        move = materialise(edges.groupBy("a").agg(first.alias("first")).select("a", F.col("first.id").alias("to")))
        moves.append(move)
        other = move.select(F.col("a").alias("b"), F.col("to").alias("other"))
        edges = materialise(edges.join(move, "a").join(other, "b").where("to <> other")
                            .select(F.col("to").alias("a"), F.col("other").alias("b")).distinct())
    if not moves:
        return ends.select(F.col("a").alias("id"), F.col("a").alias("group_id"))
    found = moves.pop()
    for move in reversed(moves):
        later = found.select(F.col("a").alias("to"), F.col("to").alias("end"))
        found = move.join(later, "to", "left").select("a", F.coalesce("end", "to").alias("to"))
    found = materialise(found)
    smallest = found.groupBy("to").agg(F.min("a").alias("group_id"))
    return found.join(smallest, "to").select(F.col("a").alias("id"), "group_id")
