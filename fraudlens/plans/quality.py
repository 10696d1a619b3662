"""Runnable data-quality, semantic-layer and sampling queries over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import quality, questions, sampling, semantic
from fraudlens.sources.tables import MODEL_TABLES, TABLES, load


def _model(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    t = load(spark, path)
    return {name: t.table(name) for name in MODEL_TABLES}


def _by_file_name(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {TABLES[name][0]: df for name, df in _model(spark, path).items()}


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_keys(_model(spark, path))


def orphan_keys(spark: SparkSession, path: str) -> DataFrame:
    return quality.orphan_keys(_model(spark, path))


def column_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.column_violations(_model(spark, path))


def domain_violations(spark: SparkSession, path: str) -> DataFrame:
    return quality.domain_violations(_model(spark, path))


def sensitive_columns(spark: SparkSession, path: str) -> DataFrame:
    return quality.sensitive_columns(_model(spark, path))


def semantic_table(spark: SparkSession, path: str, table: str = "transactions") -> DataFrame:
    return semantic.semantic_table(load(spark, path).table(table), table)


def enriched_transactions(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return semantic.enriched_transactions(t.txns, t.accounts, t.customers, t.merchants,
                                          t.fraud_labels)


def measures_by(spark: SparkSession, path: str) -> DataFrame:
    """Example question: monthly transactions, amount and fraud by channel and segment."""
    wide = enriched_transactions(spark, path)
    return semantic.measures_by(wide, ["channel", "customer_segment"], semantic.DEFAULT_MEASURES,
                                time_column="transaction_timestamp", time_grain="month")


def sample_transactions(spark: SparkSession, path: str) -> DataFrame:
    return sampling.sample_transactions(load(spark, path).txns)


def approx_daily_affected_customers(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return sampling.approx_daily_affected_customers(t.txns, t.accounts, t.fraud_labels)


def approx_amount_quantiles_by_channel(spark: SparkSession, path: str) -> DataFrame:
    return sampling.approx_amount_quantiles_by_channel(load(spark, path).txns)


def facts_by_dimension(spark: SparkSession, path: str) -> DataFrame:
    """Every fact of the semantic model by every category it can reach."""
    return semantic.facts_by_dimension(_by_file_name(spark, path))


def semantic_questions(spark: SparkSession, path: str) -> DataFrame:
    """Five business questions that combine facts with categories, months and filters."""
    return questions.answer_all(_by_file_name(spark, path), questions.BUSINESS_QUESTIONS)
