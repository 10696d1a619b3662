"""Near-duplicate embeddings, found with an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import components, corpus_table, stored

BLOCK = 2048


def nearest_codes(half: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every half vector to every codeword."""
    return (half ** 2).sum(axis=1)[:, None] - 2 * half @ book.T + (book ** 2).sum(axis=1)


def train_codebook(halves: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """k-means from evenly spaced starting points of the sample."""
    book = halves[np.linspace(0, len(halves) - 1, min(size, len(halves))).astype(int)]
    for _ in range(rounds):
        code = nearest_codes(halves, book).argmin(axis=1)
        book = np.stack([halves[code == k].mean(axis=0) if (code == k).any() else book[k]
                         for k in range(len(book))])
    return book


@dataclass
class MultiIndex:
    """One codebook for each half of the vectors; a cell is a pair of codewords.

    ``reach`` is how far across cell borders a partner is looked for.
    """

    books: list[np.ndarray]
    reach: float

    def cells(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The cells to visit for each unit vector, nearest first, its own in front.

        A cell's distance combines, over both halves, how far the vector is from the border
        with that codeword. Cells come in that order until ``reach`` is passed.
        """
        gaps, width = [], vectors.shape[1] // 2
        for half, book in zip((vectors[:, :width], vectors[:, width:]), self.books):
            square = nearest_codes(half, book)
            own = square.argmin(axis=1)
            between = np.sqrt(nearest_codes(book, book).clip(0))[own]
            gap = (square - square.min(axis=1, keepdims=True)) / (2 * np.maximum(between, 1e-9))
            gap[np.arange(len(own)), own] = -1e-9
            gaps.append(np.sign(gap) * gap ** 2)
        total = (gaps[0][:, :, None] + gaps[1][:, None, :]).reshape(len(vectors), -1)
        order = np.argsort(total, axis=1, kind="stable")
        counts = (total <= self.reach ** 2).sum(axis=1)
        return [row[:n].astype(np.int32) for row, n in zip(order, counts)]


def train_index(vectors: DataFrame, threshold: float, codewords: int = 16, sample: int = 10_000,
                target_recall: float = 0.99) -> MultiIndex | None:
    """Fit the codebooks on at most about ``sample`` vectors, drawn by a hash of the id.

    Vectors at the threshold lie sqrt(2 - 2 threshold) apart, in any direction; along the line
    across a border that is a normal deviate, whose quantile for ``target_recall`` gives the reach.
    """
    total = vectors.count()
    share = min(1.0, sample / max(total, 1))
    rows = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = rows.orderBy("id").select("unit").toPandas()["unit"]
    if not len(found):
        found = vectors.limit(1).select("unit").toPandas()["unit"]
        if not len(found):
            return None
    data = np.stack(found.to_list())
    width = data.shape[1] // 2
    apart = np.sqrt(2 - 2 * threshold) / np.sqrt(data.shape[1])
    return MultiIndex([train_codebook(h, codewords) for h in (data[:, :width], data[:, width:])],
                      NormalDist().inv_cdf((1 + target_recall) / 2) * apart)


def link_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare the queries of one block with the vectors stored in it.

    Returns for every id how many it is linked with here (copies counted) and the smallest id
    that links inside the block reach. No pair leaves the block.
    """
    asked, held = rows[~rows["home"]], rows[rows["home"]]
    empty = pd.DataFrame({"id": rows["id"][:0], "links": np.zeros(0, np.int64), "root": rows["id"][:0]})
    if not len(asked) or not len(held):
        return empty
    q, s = asked["id"].to_numpy(), held["id"].to_numpy()
    near = np.stack(asked["unit"].to_list()) @ np.stack(held["unit"].to_list()).T >= threshold
    near &= q[:, None] != s[None, :]
    links, far = near @ held["copies"].to_numpy(), np.iinfo(np.int64).max
    root_q, root_s = q.copy(), s.copy()
    while True:
        next_q = np.minimum(root_q, np.where(near, root_s[None, :], far).min(axis=1))
        next_s = np.minimum(root_s, np.where(near, next_q[:, None], far).min(axis=0))
        if (next_q == root_q).all() and (next_s == root_s).all():
            break
        root_q, root_s = next_q, next_s
    found = pd.DataFrame({"id": np.concatenate([q, s]), "root": np.concatenate([root_q, root_s]),
                          "links": np.concatenate([links, np.zeros(len(s), np.int64)])})
    return found[(found["links"] > 0) | (found["id"] != found["root"])][["id", "links", "root"]]


def near_vectors(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", **index) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least ``threshold``.

    One row per input row: the id, ``n_links``, ``component_id`` (the smallest id that links reach)
    and ``kept`` (whether that is the row's own). Rows with a null label, and vectors that are null
    or zero or have null or non-finite components, are linked with nothing. All other vectors must
    have one length.

    Equal vectors are combined first. Each distinct vector is stored in one cell of the index and
    looks for partners in the nearest cells. A cell with many vectors is split into blocks of
    about 2,048 by 2,048, so no task holds a large group; blocks return counts, not pairs.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          F.transform(vector_col, lambda x: x.cast("double")).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (norm > 0) & (norm < float("inf")))
    groups = stored(rows.filter(usable).groupBy("label", "v")
                    .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                    .withColumn("unit", F.transform("v", lambda x: x / norm)), "vectors")
    index_ = train_index(groups, threshold, **index)
    own = rows.select(F.col("id").alias(id_col))
    if index_ is None:
        return own.select(id_col, F.lit(0).cast("long").alias("n_links"),
                          F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    shared = spark.sparkContext.broadcast(index_)

    @F.pandas_udf("array<int>")
    def visits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for units in batches:
            found = []
            for start in range(0, len(units), BLOCK):
                found += shared.value.cells(np.stack(units.iloc[start:start + BLOCK].to_list()))
            yield pd.Series(found, dtype=object)

    placed = stored(groups.withColumn("cells", visits("unit")), "placed-vectors")
    homes = placed.select("label", F.col("cells")[0].alias("cell"), "id", "copies", "unit")
    asked = placed.select("label", F.explode("cells").alias("cell"), "id", "copies", "unit")
    parts = lambda df, name: df.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = stored(parts(homes, "s").join(parts(asked, "q"), ["label", "cell"]), "cells")

    def dealt(df: DataFrame, mine: str, other: str, home: bool) -> DataFrame:
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        return (df.join(sizes, ["label", "cell"]).withColumn("mine", F.pmod(F.xxhash64("id"), mine))
                .select("label", "cell", F.col("mine").alias(f"{mine}_part"), each.alias(f"{other}_part"),
                        "id", "copies", "unit", F.lit(home).alias("home")))

    blocks = dealt(homes, "s", "q", True).unionByName(dealt(asked, "q", "s", False))
    found = stored(blocks.groupBy("label", "cell", "s_part", "q_part")
                   .applyInPandas(lambda rows: link_block(rows, threshold), "id long, links long, root long"),
                   "vector-links")
    joined = components(found, "id", "root")
    linked = (groups.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(joined, "id", "left")
              .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "id").alias("component_id")))
    return (rows.join(linked, ["label", "v"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def embedding_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98."""
    return near_vectors(corpus_table(spark, path, "embeddings"))
