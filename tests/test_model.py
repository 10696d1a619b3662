from pyspark.sql import functions as F

from fraudlens.operators import model as M
from fraudlens.plans import model as P


def test_train_and_score(spark, sf001):
    report = {r.split: r for r in P.train_fraud_model(spark, sf001).collect()}
    assert set(report) == {"train", "test"}
    assert report["test"].auc >= 0.65
    scores = P.score_fraud_model(spark, sf001)
    from fraudlens.sources.tables import load
    t = load(spark, sf001)
    assert scores.count() == t.txns.select("transaction_id").distinct().count()
    bad = scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)
                       | F.col("fraud_score").isNull()).count()
    assert bad == 0
    # The saved model's scores reproduce the reported test AUC.
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    examples = M.training_examples(M.fraud_features(t.txns, t.accounts, t.customers, t.merchants),
                                   t.fraud_labels)
    _, test = M.split_frames(examples)
    scored = test.join(scores, "transaction_id")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="fraud_score").evaluate(scored)
    assert abs(auc - report["test"].auc) < 1e-6


def test_features_use_no_labels(spark, sf001):
    from fraudlens.sources.tables import load
    t = load(spark, sf001)
    feats = M.fraud_features(t.txns, t.accounts, t.customers, t.merchants)
    assert not {"is_fraud", "fraud_type", "alert_id", "label"} & set(feats.columns)


def test_scoring_without_a_model_computes_features_once(spark, sf0001, tmp_path, monkeypatch):
    (tmp_path / "tables").symlink_to(sf0001)
    calls, features = [], M.fraud_features
    monkeypatch.setattr(M, "fraud_features", lambda *tables: calls.append(1) or features(*tables))
    assert P.score_fraud_model(spark, str(tmp_path / "tables")).count() > 0
    assert len(calls) == 1


def test_detectors_share_one_reading_of_the_transactions(spark, sf0001):
    from fraudlens.sources.tables import load
    t = load(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    M.fraud_features(t.txns.mapInArrow(count, t.txns.schema), t.accounts, t.customers, t.merchants).count()
    assert 0 < read.value <= 2 * t.txns.count()  # once to find the borders of id ranges, once to sort


def test_features_equal_the_detectors(spark, sf0001):
    from fraudlens.operators import amounts, devices, geography, rules
    from fraudlens.sources.tables import load
    t = load(spark, sf0001)
    # Made up for the test: many equal times, repeated rows and accounts that are not in the table.
    txns = (t.txns.union(t.txns.limit(50))
            .withColumn("transaction_timestamp", F.date_trunc("hour", "transaction_timestamp").cast("timestamp_ntz"))
            .withColumn("account_id", F.when(F.crc32(F.col("account_id").cast("binary")) % 5 == 0,
                                             F.concat(F.lit("gone "), "account_id")).otherwise(F.col("account_id"))))
    got = M.fraud_features(txns, t.accounts, t.customers, t.merchants).cache()
    ids = lambda df: sorted(r[0] for r in df.select("transaction_id").distinct().collect())
    flags = rules.rule_flags(txns, t.accounts).cache()
    for rule in rules.RULE_NAMES:
        assert ids(got.where(F.col(rule) == 1)) == ids(flags.where(rule)), rule
    assert ids(got.where("new_device = 1")) == ids(devices.new_device_flags(txns).where("new_device"))
    assert ids(got.where("ip_change = 1")) == ids(devices.ip_changes(txns))
    assert ids(got.where("amount_anomaly = 1")) == ids(amounts.amount_anomalies(txns, t.accounts))
    shared = devices.shared_devices(txns)
    assert ids(got.where("shared_device = 1")) == ids(txns.join(
        shared, txns.device_type.eqNullSafe(shared.device_type) & (txns.ip_address == shared.ip_address)))
    score = lambda df, c: sorted(map(tuple, df.where(F.col(c) > 0).select("transaction_id", F.col(c).cast("int")).collect()))
    assert score(got, "geo_score") == score(geography.geo_risk_score(txns, t.accounts), "geo_risk_score")
