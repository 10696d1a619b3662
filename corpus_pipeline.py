"""Turn raw documents into tokenised training data.

``STAGES`` lists the steps in order. Each takes (spark, docs, path) and returns a DataFrame that is
stored before the next step reads it. All steps but the last return documents with their columns:

1. drop documents whose language is not recognised;
2. keep one document of each set of equal texts;
3. keep one document of each group of near copies;
4. repeat and order documents so that the sources reach their target weights;
5. encode the texts into token ids, in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.llm.common import corpus_table, stored
from fraudlens.llm.exact import drop_exact_duplicates
from fraudlens.llm.language import keep_identified
from fraudlens.llm.mixing import curriculum
from fraudlens.llm.shingles import drop_near_duplicates
from fraudlens.llm.tokens import encode_texts


def identify_languages(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return curriculum(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    return encode_texts(docs.orderBy("training_position"), keep=["doc_id", "training_position"])


STAGES = [
    ("identify languages", identify_languages),
    ("remove exact copies", remove_exact_copies),
    ("remove near copies", remove_near_copies),
    ("mix sources", mix_sources),
    ("encode documents", encode_documents),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents of a dataset folder; returns doc_id, training_position and
    token ids, sorted by position."""
    docs = corpus_table(spark, path, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, path), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, path)
