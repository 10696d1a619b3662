"""A fraud classifier on behavioural features, trained and scored with Spark ML.

Features come only from transactions, accounts, customers and merchants and
from the detectors built on them; nothing is derived from labels or alerts.
The split is by time: transactions before ``split_ts`` train, the rest test.
Ranking quality is the area under the ROC curve on each split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.expressions import is_night, ts_micros
from fraudlens.functions.model import current_labels
from fraudlens.functions.scoring import geo_points, likelihood_points
from fraudlens.operators.amounts import amount_anomalies
from fraudlens.operators.devices import ip_changes, new_device_flags, shared_devices
from fraudlens.operators.geography import geo_risk_score
from fraudlens.operators.kpis import ntz
from fraudlens.operators.rules import rule_flags
from fraudlens.sources.storage import stored

SPLIT_TS = "2024-03-10 00:00:00"
CATEGORICAL = ["channel", "transaction_type", "device_type", "account_type", "customer_segment",
               "category"]
NUMERIC = ["log_amount", "hour", "weekday", "night", "likelihood", "abroad", "high_value",
           "velocity", "geographic", "after_hours", "new_device", "ip_change", "shared_device",
           "amount_anomaly", "geo_score", "customer_risk", "merchant_risk", "merchant_verified"]
# The inputs the classifier uses: the features that carried signal out of time on
# held-out months; the wider feature table stays available for analysis.
MODEL_INPUTS = ["log_amount", "likelihood", "abroad", "velocity", "geo_score", "new_device",
                "ip_change", "night", "high_value"]


def _short_ids(txns: DataFrame, accounts: DataFrame, customers: DataFrame,
               merchants: DataFrame) -> DataFrame:
    """Distinct transactions with what accounts, customers and merchants say about them, stored.

    Detectors shuffle the ids many times, so transaction_id, account_id and customer_id are short
    here. Transactions are numbered in the order of their ids, which breaks ties between equal
    times; ``_id`` keeps the id itself.
    """
    known = stored(accounts.where(F.col("account_id").isNotNull())
                   .select("account_id", "customer_id", "account_type",
                           F.monotonically_increasing_id().alias("_account")), "numbered-accounts")
    owners = known.groupBy("customer_id").agg(F.min("_account").alias("_customer"))
    known = (known.join(owners, "customer_id", "left")
             .join(customers.select("customer_id", F.col("risk_score").alias("_crisk"),
                                    "customer_segment"), "customer_id", "left").drop("customer_id"))
    shops = merchants.select("merchant_id", "category", F.col("risk_rating").alias("_mrisk"), "is_verified")
    rows = (txns.where(F.col("transaction_id").isNotNull())
            .select("transaction_id", "account_id", "merchant_id", "transaction_timestamp", "amount",
                    "channel", "transaction_type", "device_type", "ip_address", "location_country",
                    "latitude", "longitude")
            .repartitionByRange("transaction_id").dropDuplicates(["transaction_id"])
            .sortWithinPartitions("transaction_id").withColumn("_n", F.monotonically_increasing_id()))
    # An account that is not in the table keeps its id, marked so that it equals no number.
    account = F.coalesce(F.col("_account").cast("string"), F.concat(F.lit("id "), "account_id"))
    return stored(rows.join(shops, "merchant_id", "left").drop("merchant_id")
                  .join(known, "account_id", "left")
                  .withColumn("account_id", account).drop("_account")
                  .withColumnsRenamed({"transaction_id": "_id", "_n": "transaction_id",
                                       "_customer": "customer_id"})
                  .withColumn("_m", ts_micros("transaction_timestamp")), "model-transactions")


def fraud_features(txns: DataFrame, accounts: DataFrame, customers: DataFrame,
                   merchants: DataFrame) -> DataFrame:
    """One feature row per distinct transaction (no label- or alert-derived input).

    The detectors read the same stored rows, and each leaves little more than a number per
    transaction it flags.
    """
    rows = _short_ids(txns, accounts, customers, merchants)
    owned = rows.where(F.col("customer_id").isNotNull())

    def flagged(found: DataFrame, name: str) -> DataFrame:
        return stored(found.select("transaction_id", F.lit(1.0).alias(name)), "model-flags")

    geo = stored(geo_risk_score(txns, accounts, customer_rows=owned).where("geo_risk_score > 0")
                 .drop("customer_id"), "model-flags")
    flags = stored(rule_flags(txns, accounts, rows=rows, moves=geo)
                   .select("transaction_id", "high_value", "velocity", "geographic", "after_hours"), "model-flags")
    device = shared_devices(txns, rows=rows).select(F.col("device_type").alias("_d"), F.col("ip_address").alias("_i"))
    shared = flagged(rows.join(device, F.col("device_type").eqNullSafe(F.col("_d"))
                               & (F.col("ip_address") == F.col("_i")), "left_semi"), "shared_device")
    nd = flagged(new_device_flags(txns, rows=rows).where(F.col("new_device")), "new_device")
    ip = flagged(ip_changes(txns, rows=rows), "ip_change")
    anomaly = flagged(amount_anomalies(txns, accounts, customer_rows=owned), "amount_anomaly")
    feats = rows.join(flags, "transaction_id")
    for found in (shared, nd, ip, anomaly, geo.select("transaction_id", "geo_risk_score")):
        feats = feats.join(found, "transaction_id", "left")

    def b(c):
        return F.col(c).cast("double")

    return feats.select(
        F.col("_id").alias("transaction_id"), "transaction_timestamp",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in CATEGORICAL],
        F.log1p(F.col("amount").cast("double")).alias("log_amount"),
        F.hour("transaction_timestamp").cast("double").alias("hour"),
        F.weekday("transaction_timestamp").cast("double").alias("weekday"),
        is_night("transaction_timestamp").cast("double").alias("night"),
        likelihood_points().cast("double").alias("likelihood"),
        geo_points().cast("double").alias("abroad"),
        b("high_value").alias("high_value"), b("velocity").alias("velocity"),
        b("geographic").alias("geographic"), b("after_hours").alias("after_hours"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
          for c in ("new_device", "ip_change", "shared_device", "amount_anomaly")],
        F.coalesce(b("geo_risk_score"), F.lit(0.0)).alias("geo_score"),
        F.coalesce(b("_crisk"), F.lit(50.0)).alias("customer_risk"),
        F.coalesce(b("_mrisk"), F.lit(3.0)).alias("merchant_risk"),
        F.coalesce(b("is_verified"), F.lit(0.0)).alias("merchant_verified"))


def training_examples(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features with the target: the current label's is_fraud, non-NULL only."""
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud"))
    return (features.join(lab.select("transaction_id", "is_fraud"), "transaction_id")
            .where(F.col("is_fraud").isNotNull())
            .withColumn("label", F.col("is_fraud").cast("double")))


def fraud_pipeline(inputs: list[str] = MODEL_INPUTS, categorical: list[str] = (),
                   reg: float = 0.05) -> Pipeline:
    """Assemble numeric inputs (and one-hot categorical ones) into a logistic regression."""
    cats = list(categorical)
    stages = [StringIndexer(inputCol=c, outputCol=c + "_idx", handleInvalid="keep",
                            stringOrderType="alphabetAsc") for c in cats]
    if cats:
        stages.append(OneHotEncoder(inputCols=[c + "_idx" for c in cats],
                                    outputCols=[c + "_vec" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=list(inputs) + [c + "_vec" for c in cats],
                                  outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                     regParam=reg, standardization=True))
    return Pipeline(stages=stages)


def split_frames(examples: DataFrame, split_ts=SPLIT_TS) -> tuple[DataFrame, DataFrame]:
    cut = ntz(split_ts)
    return (examples.where(F.col("transaction_timestamp") < cut),
            examples.where(F.col("transaction_timestamp") >= cut))


def evaluate(model: PipelineModel, frames: dict[str, DataFrame]) -> DataFrame:
    """Examples, positives and ROC AUC per named split."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    rows = []
    for name, df in frames.items():
        scored = model.transform(df)
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")).first()
        auc = evaluator.evaluate(scored) if stats.p and stats.p < stats.n else None
        rows.append((name, int(stats.n), int(stats.p or 0), auc))
    spark = next(iter(frames.values())).sparkSession
    return spark.createDataFrame(rows, "split string, examples bigint, positives bigint, auc double")


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """fraud_score in [0, 1] per transaction: the model's probability of fraud."""
    return model.transform(features).select(
        "transaction_id", vector_to_array("probability")[1].alias("fraud_score"))
