"""Whiten embeddings: project them on their leading principal components, each with variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table, stored

#: Entries are read in steps of 1/256, so that counts, sums and deviations are exact integers.
STEPS = 256
#: Tasks that add up matrices; each sends one matrix to the next stage.
ADDERS = 4096
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a symmetric matrix: diagonal, off-diagonal and the basis used."""
    a, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if not mirror.any():
            continue
        mirror /= np.linalg.norm(mirror)
        a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return np.diag(a), np.diag(a, 1), basis


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues of a tridiagonal matrix lie below each value of ``at``."""
    tiny = np.finfo(float).tiny
    pivot, below = np.ones(len(at)), np.zeros(len(at), int)
    for d, square in zip(diagonal, np.concatenate(([0.0], off ** 2))):
        pivot = d - at - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_values(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> np.ndarray:
    """The ``wanted`` largest eigenvalues, falling, by bisection on Sturm counts."""
    reach = np.abs(np.concatenate(([0.0], off))) + np.abs(np.concatenate((off, [0.0])))
    low = np.full(wanted, (diagonal - reach).min())
    high = np.full(wanted, (diagonal + reach).max())
    smallest = EPS * max(abs(low[0]), abs(high[0])) / 2
    while (high - low).max() > smallest:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        above = len(diagonal) - count_below(diagonal, off, middle) > np.arange(wanted)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) by inverse iteration. Eigenvalues closer than a thousandth of the
    matrix's size form a cluster, whose vectors are kept orthogonal to one another."""
    matrix = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size, draw, found = np.abs(matrix).sum(axis=0).max(), np.random.default_rng(0), []
    for value in values:
        cluster = [v for other, v in zip(values, found) if other - value <= size / 1000]
        shifted = matrix - (value + 2 * EPS * size * (1 + len(cluster))) * np.eye(len(matrix))
        vector = draw.standard_normal(len(matrix))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for other in cluster * 2:
                vector -= other * (other @ vector)
        found.append(vector / np.linalg.norm(vector))
    return np.stack(found, axis=1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrix that ``part`` makes of a block of them.

    Every task adds up its own blocks and the cluster adds up the tasks' matrices, so one matrix
    reaches the driver.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(np.stack(batch["x"].to_list()))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"i": np.arange(len(total)), "values": list(total)})

    exact = {"long": "decimal(38,0)"}.get(kind, kind)
    cells = (vectors.coalesce(ADDERS).mapInPandas(add, f"i int, values array<{kind}>")
             .select("i", F.posexplode("values").alias("j", "value"))
             .groupBy("i", "j").agg(F.sum(F.col("value").cast(exact)).alias("value"))).toPandas()
    total = np.zeros((cells["i"].max() + 1, cells["j"].max() + 1), object if kind == "long" else float)
    total[cells["i"], cells["j"]] = [int(v) for v in cells["value"]] if kind == "long" else cells["value"]
    return total


@dataclass
class Whitening:
    """``n`` vectors of sums ``sums`` were fitted; columns of ``axes`` are components over the root
    of their eigenvalue; ``explained`` is each one's share of the variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apart(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact: as 64-bit integers where squares of it cannot overflow, else as
        Python's integers."""
        most = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        small = most * most * len(self.sums) < 1 << 63
        return self.n * x.astype(np.int64 if small else object) - self.sums.astype(np.int64 if small else object)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.apart(x).astype(float) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.axes


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit on each distinct vector (column ``x``, arrays of one length) once; None without any.

    Sums are exact and known before the covariance is added up, so a large common offset costs no
    precision. Components without variance are left out.
    """
    first = summed(vectors, lambda x: np.append(len(x), x.sum(axis=0))[None, :], "long") if not vectors.isEmpty() else None
    if first is None:
        return None
    fit = Whitening(first[0, 0], first[0, 1:], np.zeros((first.shape[1] - 1, 0)), np.zeros(0))

    def scatter(project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = project(x)
            return z.T @ z
        return summed(vectors, part, "double") / fit.n

    covariance = scatter(fit.centred)
    diagonal, off, basis = tridiagonal((covariance + covariance.T) / 2)
    values = leading_values(diagonal, off, min(components, len(diagonal)))
    values = values[values > len(diagonal) * EPS * np.trace(covariance)]
    if len(values):
        fit.axes = basis @ eigenvectors(diagonal, off, values) / np.sqrt(values)
        fit.explained = values / np.trace(covariance)
        fit.identity_error = float(np.abs(scatter(fit.whiten) - np.eye(len(values))).max())
    return fit


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: the vector's whitened coordinate.

    Entries are rounded down to steps of 1/256 and then count as integers x. Equal vectors are
    fitted once. Columns: the id; ``component`` from 1, by falling variance; ``n``, vectors fitted;
    ``deviation``, the exact sum of (n x - S)^2 with S the sums over the fitted vectors (null beyond
    64 bits); ``whitened``; ``explained``, the component's share of all variance; and
    ``identity_error``, how far the whitened vectors' covariance is from the identity.

    Vectors that are null or empty, or have an entry that is null, not finite or 2^31 or more in
    size, are left out, as are those of another length than most have (the longer, if two lengths
    are equally common). Components without variance have no rows, so equal vectors alone give
    none. Rows that repeat an id each have their own.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda c: c.cast("double")).alias("v"))
    usable = F.forall("v", lambda c: F.coalesce(F.abs(c) < float(1 << 31), F.lit(False)))
    rows = rows.filter(usable & (F.size("v") > 0))
    length = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.filter(F.size("v") == (length["length"] if length else 0)).select(
        "id", F.transform("v", lambda c: F.floor(c * STEPS)).alias("x"))
    fit = fit_whitening(stored(rows.select("x").distinct(), "distinct-vectors"), components)
    fit = fit or Whitening(0, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0))
    shared = vectors.sparkSession.sparkContext.broadcast(fit)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch.to_list())
            far = (shared.value.apart(x) ** 2).sum(axis=1)
            yield pd.DataFrame({"deviation": pd.array([int(v) if v < 1 << 63 else None for v in far], "Int64"),
                                "whitened": list(shared.value.whiten(x))})

    found = rows.select("id", project("x").alias("found"))
    explained = F.array(*map(F.lit, fit.explained.tolist())).cast("array<double>")
    return (found.select("id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("at") + 1).alias("component"),
                    F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(fit.identity_error).alias("identity_error")))


def embedding_components(spark: SparkSession, path: str) -> DataFrame:
    """All embeddings on their four leading whitened components."""
    return whiten(corpus_table(spark, path, "embeddings"))
