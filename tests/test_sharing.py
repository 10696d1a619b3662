"""Questions over the semantic model and masked copies."""

from functools import reduce

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.masking import IDS, MASKED_CUSTOMERS_SQL, mask_table
from fraudlens.operators.questions import BUSINESS_QUESTIONS_SQL, Question, answer
from fraudlens.plans import jobs, quality
from fraudlens.sources.tables import MODEL_TABLES, load
from tests.oracle import assert_same


@pytest.mark.parametrize("query,sql", [(quality.semantic_questions, BUSINESS_QUESTIONS_SQL),
                                       (jobs.publish_masked_dataset, MASKED_CUSTOMERS_SQL)])
def test_queries_equal_sql(spark, sf001, odd_dir, query, sql):
    for path in (sf001, odd_dir):
        assert_same(query(spark, path), path, sql)


def test_balances_count_once_however_far_the_category_lies(spark):
    rows = lambda data, schema: spark.createDataFrame(data, schema)
    tables = {
        "customers": rows([("c", "Basic")], "customer_id string, customer_segment string"),
        "accounts": rows([("a", "c", 5), ("b", "c", None), ("d", None, 7)],
                         "account_id string, customer_id string, balance int"),
        "merchants": rows([("m", "Food"), ("n", "Food"), ("o", "Fuel")], "merchant_id string, category string"),
        "txns": rows([("1", "a", "m"), ("2", "a", "n"), ("3", "a", "o"), ("4", "b", "m"), ("5", None, "o")],
                     "transaction_id string, account_id string, merchant_id string"),
        "fraud_labels": rows([("l", "1", True), ("k", "1", True)],
                             "label_id string, transaction_id string, is_fraud boolean"),
        "alerts": rows([("x", "2", "High")], "alert_id string, transaction_id string, severity string"),
    }
    ask = lambda *q, **where: {r["category"]: (r["fact_rows"], r["total"], r["mean"])
                               for r in answer(tables, Question(*q, **where)).collect()}
    assert ask("accounts.balance", "merchants.category") == {
        "Food": (2, 5, 5.0), "Fuel": (1, 5, 5.0), None: (1, 7, 7.0)}
    assert ask("accounts.balance", "alerts.severity") == {"High": (1, 5, 5.0), None: (3, 12, 6.0)}
    assert ask("accounts.balance", "customers.customer_segment",
               where={"fraud_labels.is_fraud": lambda c: c.isNull()}) == {"Basic": (2, 5, 5.0), None: (1, 7, 7.0)}


def test_masked_copies_join_like_the_originals_and_hold_no_personal_data(spark, sf0001):
    t = load(spark, sf0001)
    copies = {name: mask_table(t.table(name), name, "secret").cache() for name in MODEL_TABLES}
    for child, parent, key in [("accounts", "customers", "customer"), ("transactions", "accounts", "account"),
                               ("transactions", "merchants", "merchant"), ("alerts", "transactions", "transaction"),
                               ("fraud_labels", "transactions", "transaction"), ("alerts", "customers", "customer")]:
        original = t.table(child).join(t.table(parent), f"{key}_id").count()
        assert copies[child].join(copies[parent], f"{key}_token").count() == original > 0
    private = [t.table(name).select(F.col(c).cast("string").alias("v")) for name, columns in {
        **IDS, "customers": ["customer_id", "customer_name", "email", "phone", "address", "city", "postal_code"]}.items()
        for c in columns]
    private += [t.accounts.select("account_number"), t.txns.select("ip_address"), t.txns.select("description"),
                t.txns.select(F.col("latitude").cast("string")), t.alerts.select("description"),
                t.alerts.select("resolution_notes"), t.fraud_labels.select("notes")]
    private = reduce(lambda a, b: a.union(b), private).distinct()
    shown = reduce(lambda a, b: a.union(b), [df.select(F.col(c).cast("string").alias("shown"))
                                             for df in copies.values() for c in df.columns]).distinct()
    assert private.join(shown, private.v == shown.shown).count() == 0
