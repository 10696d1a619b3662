"""Runnable model jobs: train (with a time split) and score every transaction."""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from fraudlens.operators import model as M
from fraudlens.sources.storage import shared_dir, stored
from fraudlens.sources.tables import load


def model_path(spark: SparkSession, path: str) -> str:
    """Where the model trained on the dataset at ``path`` is saved."""
    key = hashlib.md5(path.rstrip("/").encode()).hexdigest()
    return f"{shared_dir(spark)}/fraudlens/fraud_model/{key}"


def _features(spark: SparkSession, path: str) -> DataFrame:
    t = load(spark, path)
    return M.fraud_features(t.txns, t.accounts, t.customers, t.merchants)


def _train(spark: SparkSession, path: str, features: DataFrame, split_ts=M.SPLIT_TS) -> DataFrame:
    examples = stored(M.training_examples(features, load(spark, path).fraud_labels), "model-examples")
    train, test = M.split_frames(examples, split_ts)
    model = M.fraud_pipeline().fit(train)
    model.write().overwrite().save(model_path(spark, path))
    return M.evaluate(model, {"train": train, "test": test})


def train_fraud_model(spark: SparkSession, path: str, split_ts=M.SPLIT_TS) -> DataFrame:
    """Fit on transactions before ``split_ts``, save the model, report AUC on both splits."""
    return _train(spark, path, _features(spark, path), split_ts)


def score_fraud_model(spark: SparkSession, path: str) -> DataFrame:
    """Score every distinct transaction with the saved model (trained first if missing, on the
    same features)."""
    location = model_path(spark, path)
    features = _features(spark, path)
    try:
        model = PipelineModel.load(location)
    except Exception as err:
        if "does not exist" not in str(err) and "PATH_NOT_FOUND" not in str(err) \
                and "Input path" not in str(err):
            raise
        features = stored(features, "model-features")
        _train(spark, path, features)
        model = PipelineModel.load(location)
    return M.score(model, features)
