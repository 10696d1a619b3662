"""Score toxicity with FTRL-proximal logistic regression over hashed words, pairs and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table, in_fold

FEATURES = 1 << 20
#: Lower-cases A-Z and turns every other ASCII character but digits into a space.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


class WordHashes(dict):
    """Hash of each word, remembered; forgets all when it holds too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 400_000:
            self.clear()
        self[word] = value = crc32(word)
        return value


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Distinct hashed features of a whole text: its words, neighbouring words and words one apart."""
    found = (text or "").encode().translate(LETTERS).split()
    w = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    pairs = [w, w[:-1] * np.uint64(1000003) + w[1:], w[:-2] * np.uint64(7368787) + w[2:]]
    mixed = np.concatenate(pairs) * np.uint64(0x9E3779B97F4A7C15)
    return np.unique((mixed >> np.uint64(44)).astype(np.uint32))


class Ftrl:
    """Logistic regression with a learning rate per coordinate and weights held at zero by L1."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * np.minimum(np.abs(z), self.l1) - z
        return pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + error * error


def train_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                   id_col: str = "doc_id", sample: int = 40_000, per_learner: int = 10_000,
                   epochs: int = 3) -> np.ndarray:
    """Weights learned from about ``sample`` labelled texts, the last one being the bias.

    The sample is drawn by a hash of the id. It is dealt to learners of about ``per_learner``
    texts, one task each; their weights are averaged and only those that are not zero, at most
    one for each of the hashed features, reach the driver. Rows without a label teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"),
                           F.pmod(F.xxhash64(id_col), F.lit(1 << 30)).alias("draw"))
    rows = rows.filter("label IS NOT NULL")
    total = rows.count()
    rows = rows.filter(F.col("draw") < int(min(1.0, sample / max(total, 1)) * (1 << 30)))
    learners = max(1, round(min(total, sample) / per_learner))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group, hashes, model = group.sort_values(["draw", "label"]), WordHashes(), Ftrl()
        examples = [np.append(features(t, hashes), FEATURES) for t in group["text"]]
        for _ in range(epochs):
            for at, label in zip(examples, group["label"]):
                model.learn(at, label)
        weights = model.weights()
        at = np.flatnonzero(weights)
        return pd.DataFrame({"feature": at, "weight": weights[at]})

    parts = (rows.withColumn("learner", F.col("draw") % learners).groupBy("learner")
             .applyInPandas(fit, "feature int, weight double"))
    found = parts.groupBy("feature").agg((F.sum("weight") / learners).alias("weight")).toPandas()
    weights = np.zeros(FEATURES + 1, np.float32)
    weights[found["feature"]] = found["weight"]
    return weights


def sample_labels(labels: DataFrame, size: int = 40_000, id_col: str = "doc_id",
                  label_col: str = "toxic") -> DataFrame:
    """The label of about ``size`` ids, drawn by a hash of the id; the highest where an id has several.
    That bound allows broadcasting them, so that only texts to learn from are shuffled."""
    rows = labels.filter(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias(label_col))
    share = min(1.0, size / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text",
                   keep: list[str] = ["doc_id"]) -> DataFrame:
    """The ``keep`` columns and ``score``, the probability (0 to 1) that a whole text is toxic.
    Null and empty texts get the score of the bias alone."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            sums = np.array([weights[features(t, hashes)].sum(dtype=float) for t in texts])
            yield pd.Series(1 / (1 + np.exp(-(sums + weights[FEATURES]).clip(-35, 35))))

    return docs.select(*keep, score(text_col).alias("score"))


def document_toxicity(spark: SparkSession, path: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labelled ones."""
    docs, labels = (corpus_table(spark, path, t) for t in ("documents", "labels"))
    labels = labels.select("doc_id", "toxic").filter(~in_fold("doc_id", 4, 2))
    weights = train_toxicity(docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels)), "doc_id"))
    scored = score_toxicity(docs.select("doc_id", "text", in_fold("doc_id", 4, 2).alias("held_out")),
                            weights, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
