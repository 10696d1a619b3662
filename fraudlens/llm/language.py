"""Identify languages by the nearest of several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import corpus_table, in_fold

UNDETERMINED = "und"
FEATURES = 1 << 13
PIECE = 1 << 20
SIZES = 14


@cache
def letters() -> np.ndarray:
    """Lower-case code point of every letter; a space for everything else."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Counts of the text's hashed runs of one to three characters, case and everything but
    letters left out; None without a letter. Long texts are read piece by piece, each with the
    last two characters of the one before, so that the pieces make no difference."""
    counts, tail = None, np.array([32], np.uint64)
    for start in range(0, len(text or ""), PIECE):
        piece = text[start:start + PIECE].encode("utf-32-le")
        end = [32] if start + PIECE >= len(text) else []
        x = np.concatenate((tail, letters()[np.frombuffer(piece, np.uint32)], end)).astype(np.uint64)
        x = x[np.concatenate(([True], (x[1:] != 32) | (x[:-1] != 32)))]
        if len(x) == len(tail):
            continue
        keys, grams = x, []
        for width in range(1, 4):
            known = 0 if counts is None else max(len(tail) + 1 - width, 0)
            grams.append((keys[known:] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13))
            keys = keys[:-1] * np.uint64(1000003) + x[len(x) - len(keys) + 1:]
        found = np.bincount(np.concatenate(grams).astype(np.int64), minlength=FEATURES)
        counts, tail = found if counts is None else counts + found, x[-2:]
    return counts


def size_class(counts: np.ndarray) -> int:
    """The power of two below the number of distinct features."""
    return int(np.count_nonzero(counts)).bit_length() - 1


@dataclass
class LanguageModel:
    """Centroids of unit length, the language of each, the features' inverse frequencies, and the
    similarity that a text of each size class needs to belong to each centroid's language."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray

    def vectors(self, counts: list[np.ndarray]) -> np.ndarray:
        x = np.log1p(np.stack(counts).astype(np.float32)) * self.idf
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language, cosine to its nearest centroid (0 to 1), and whether that is near enough.
        Without any centroid nothing is too far: every text with a letter is accepted."""
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        accepted = np.zeros(len(texts), bool)
        for start in range(0, len(texts), 256):
            counts = [ngram_counts(t) for t in texts.iloc[start:start + 256]]
            at = [k for k, c in enumerate(counts) if c is not None]
            accepted[start + np.array(at, int)] = True
            if at and self.languages:
                near = self.vectors([counts[k] for k in at]) @ self.centroids.T
                names[start + np.array(at)] = np.array(self.languages, object)[near.argmax(axis=1)]
                scores[start + np.array(at)] = near.max(axis=1).clip(0, 1)
                needed = self.limits[near.argmax(axis=1), [size_class(counts[k]) for k in at]]
                accepted[start + np.array(at)] = near.max(axis=1) >= needed
        return pd.DataFrame({"lang": names, "score": scores, "accepted": accepted})


def cluster(vectors: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means from spread-out starting points. Clusters of less than 2% of the vectors are
    left out: they are odd texts, or wrongly labelled ones that would admit another language."""
    centres = vectors[:1]
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) for k in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres)
    members = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[members >= min(members.max(), 0.02 * len(vectors))].astype(np.float32)


def needed_similarity(near: np.ndarray, sizes: np.ndarray, slack: float, enough: int = 20) -> np.ndarray:
    """For each size class, ``slack`` times the similarity that all but 1% of a language's own texts of
    that size reach; of all texts up to that size where fewer than ``enough`` have it, and 0 where
    these are too few as well. Short texts are less like their language than long ones, so one
    limit for all would lose them or reject nothing."""
    limits = np.zeros(SIZES)
    for k in range(SIZES):
        like = near[sizes == k]
        like = like if len(like) >= enough else near[sizes <= k]
        limits[k] = slack * np.quantile(like, 0.01) if len(like) >= enough else 0
    return limits


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", sample_per_language: int = 1000, clusters: int = 4,
                    slack: float = 0.7) -> LanguageModel:
    """Fit the centroids on about ``sample_per_language`` labelled texts of each language.

    The sample is drawn by a hash of the id, so reruns agree. Texts stay in the cluster: Spark
    groups them by language, each group (bounded by the sample) is clustered where it lies, and
    only centroids and feature frequencies reach the driver. ``slack`` lowers the similarity that a
    text needs to be accepted below that of the least typical labelled texts.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       F.pmod(F.xxhash64(id_col), F.lit(1 << 30)).alias("draw"))
    rows = rows.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES)), np.ones(FEATURES), np.zeros((0, SIZES)))
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                            for x in (lang, int(min(1.0, sample_per_language / n) * (1 << 30)))])
    sample = rows.filter(F.col("draw") < limits[F.col("lang")])

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, texts = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for counts in map(ngram_counts, batch["text"]):
                if counts is not None:
                    seen, texts = seen + (counts > 0), texts + 1
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"feature": [*at, FEATURES], "texts": [*seen[at], texts]})

    # Added up in the cluster; the number of all texts stands behind the features.
    parts = sample.select("text").mapInPandas(frequencies, "feature int, texts long")
    seen = np.zeros(FEATURES + 1)
    for r in parts.groupBy("feature").agg(F.sum("texts").alias("texts")).collect():
        seen[r["feature"]] = r["texts"]
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, FEATURES)), idf, np.zeros((0, SIZES)))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        counts = [c for c in map(ngram_counts, group.sort_values("draw")["text"]) if c is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "centre": [], "limits": []})
        vectors = model.vectors(counts)
        centres = cluster(vectors, clusters)
        limits = needed_similarity((vectors @ centres.T).max(axis=1), np.array([size_class(c) for c in counts]), slack)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.tolist() for c in centres],
                             "limits": [limits.tolist()] * len(centres)})

    found = sample.groupBy("lang").applyInPandas(fit, "lang string, centre array<float>, limits array<double>").collect()
    found.sort(key=lambda r: (r["lang"], r["centre"]))
    centroids = np.array([r["centre"] for r in found], np.float32).reshape(-1, FEATURES)
    return LanguageModel([r["lang"] for r in found], centroids, idf, np.array([r["limits"] for r in found]).reshape(-1, SIZES))


def language_of(model: LanguageModel, text_col: str | Column = "text") -> Column:
    """Struct column (lang, score, accepted) for a text column."""
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)
    return predict(text_col)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognised; what has no letter or is far from every
    centroid goes. The model learns from the labelled documents themselves; if none is labelled,
    every text with a letter stays."""
    return docs.filter(language_of(train_languages(docs))["accepted"])


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learned from two of three folds of the labelled ones.

    ``lang_pred`` is ``und`` for null texts and texts without a letter. ``accepted`` is false
    for these and for texts too far from every centroid.
    """
    docs = corpus_table(spark, path, "documents")
    model = train_languages(docs.filter(~in_fold("doc_id", 3, 1)))
    rows = docs.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"),
                       language_of(model).alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                       "found.accepted")
