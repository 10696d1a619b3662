import datetime as dt
import uuid

from fraudlens.plans import jobs, reports
from fraudlens.sources import catalog
from fraudlens.sources.tables import load


def test_catalog_round_trip(spark, odd_dir, tmp_path):
    db = "fraud_" + uuid.uuid4().hex[:8]
    catalog.create_namespace(spark, db, str(tmp_path / "warehouse"))
    try:
        catalog.create_tables(spark, db)
        t = load(spark, odd_dir)
        for name in ["customers", "accounts", "merchants", "fraud_labels", "alerts"]:
            catalog.append(t.table(name), db, name)
        catalog.append(t.txns, db, "transactions")
        catalog.register_views(spark, db)
        kinds = {r.name: r.kind for r in catalog.list_objects(spark, db).collect()}
        assert {"customers", "transactions", "alerts"} <= set(kinds)
        assert {"transaction_summary", "daily_fraud_metrics", "merchant_risk"} <= set(kinds)
        assert spark.table("transaction_summary").count() == t.customers.count()
        assert spark.table(f"{db}.transactions").count() == t.txns.count()
    finally:
        catalog.drop_namespace(spark, db)
        spark.catalog.setCurrentDatabase("default")


def test_defaults_fill_only_missing_columns(spark):
    df = spark.createDataFrame([("c1", "Ann Lee", None)], "customer_id string, customer_name string, country string")
    out = catalog.apply_defaults(df, "customers", "2024-04-01 00:00:00").first()
    assert out.country is None  # given as NULL, so kept
    assert out.is_active is True and float(out.risk_score) == 0.0
    assert out.created_at == dt.datetime(2024, 4, 1)


def test_a_deployed_dataset_is_readable_from_another_session(spark, odd_dir):
    db = "deployed_" + uuid.uuid4().hex[:8]
    try:
        first = sorted(map(tuple, jobs.deploy_dataset(spark, odd_dir, db).collect()))
        assert sorted(map(tuple, jobs.deploy_dataset(spark, odd_dir, db).collect())) == first
        assert len(first) == 9 and all(comment for *_, comment in first)
        other = spark.newSession()
        assert {r.name: r.kind for r in catalog.list_objects(other, db).collect()} == {n: kind for n, kind, *_ in first}
        t = load(spark, odd_dir)
        assert other.table(f"{db}.transactions").schema["amount"].metadata["comment"].startswith("Also called: value")
        assert other.table(f"{db}.transactions").exceptAll(t.txns).isEmpty()
        for query in (reports.transaction_summary, reports.daily_fraud_metrics, reports.merchant_risk):
            view, wanted = other.table(f"{db}.{query.__name__}"), query(spark, odd_dir)
            assert view.dtypes == wanted.dtypes
            assert sorted(map(str, view.collect())) == sorted(map(str, wanted.collect()))
    finally:
        catalog.drop_namespace(spark, db)
