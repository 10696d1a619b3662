"""A semantic layer over the model: business names, a wide transaction table and
caller-composed measures.

The model names, for each table, its dimensions, time dimensions and facts.
``semantic_table`` exposes a table under those names; ``enriched_transactions``
attaches each transaction's account, customer, merchant and current label
through to-one joins that keep the row count; ``measures_by`` aggregates any
fact by any reachable dimensions, with an optional time grain and filter.
Nothing is parsed: questions are composed from names and Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.model import current_labels, distinct_transactions
from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte

DIMENSION, TIME, FACT = "dimension", "time_dimension", "fact"

# Per model table: (business name, stored column, kind), in the model's order.
SEMANTIC_MODEL = {
    "customers": [
        ("customer_id", "customer_id", DIMENSION), ("customer_name", "customer_name", DIMENSION),
        ("customer_segment", "customer_segment", DIMENSION), ("city", "city", DIMENSION),
        ("state", "state", DIMENSION), ("country", "country", DIMENSION),
        ("is_active", "is_active", DIMENSION), ("created_date", "created_at", TIME),
        ("risk_score", "risk_score", FACT)],
    "accounts": [
        ("account_id", "account_id", DIMENSION), ("customer_id", "customer_id", DIMENSION),
        ("account_type", "account_type", DIMENSION), ("currency", "currency", DIMENSION),
        ("account_status", "status", DIMENSION), ("balance", "balance", FACT),
        ("credit_limit", "credit_limit", FACT)],
    "transactions": [
        ("transaction_id", "transaction_id", DIMENSION), ("account_id", "account_id", DIMENSION),
        ("merchant_id", "merchant_id", DIMENSION),
        ("transaction_type", "transaction_type", DIMENSION), ("channel", "channel", DIMENSION),
        ("location_city", "location_city", DIMENSION),
        ("location_country", "location_country", DIMENSION),
        ("device_type", "device_type", DIMENSION), ("transaction_status", "status", DIMENSION),
        ("transaction_date", "transaction_timestamp", TIME), ("amount", "amount", FACT)],
    "merchants": [
        ("merchant_id", "merchant_id", DIMENSION), ("merchant_name", "merchant_name", DIMENSION),
        ("category", "category", DIMENSION), ("mcc_code", "mcc_code", DIMENSION),
        ("is_verified", "is_verified", DIMENSION),
        ("merchant_risk_rating", "risk_rating", FACT)],
    "fraud_labels": [
        ("label_id", "label_id", DIMENSION), ("transaction_id", "transaction_id", DIMENSION),
        ("is_fraud", "is_fraud", DIMENSION), ("fraud_type", "fraud_type", DIMENSION),
        ("detection_method", "detection_method", DIMENSION),
        ("confidence_score", "confidence_score", FACT)],
    "alerts": [
        ("alert_id", "alert_id", DIMENSION), ("transaction_id", "transaction_id", DIMENSION),
        ("alert_type", "alert_type", DIMENSION), ("severity", "severity", DIMENSION),
        ("alert_status", "status", DIMENSION), ("alert_date", "alert_timestamp", TIME),
        ("resolved_date", "resolved_at", TIME), ("alert_risk_score", "risk_score", FACT)],
}

# Other words that people use for a stored column.
SYNONYMS = {
    "customers": {"customer_name": ["name", "client name"], "customer_segment": ["segment", "tier", "classification"],
                  "is_active": ["active", "active status"], "created_at": ["signup date", "registration date"],
                  "risk_score": ["risk rating", "risk level"]},
    "accounts": {"account_type": ["type", "account category"], "status": ["account status"],
                 "balance": ["current balance", "account balance"]},
    "transactions": {"transaction_type": ["type", "txn type"], "channel": ["source", "origin"],
                     "location_city": ["city", "transaction city"], "location_country": ["country"],
                     "device_type": ["device"], "status": ["transaction status"],
                     "transaction_timestamp": ["date", "timestamp", "when"],
                     "amount": ["value", "transaction amount", "transaction value"]},
    "merchants": {"merchant_name": ["vendor", "store", "business"], "category": ["merchant category", "business type"],
                  "is_verified": ["verified"], "risk_rating": ["risk rating"]},
    "fraud_labels": {"is_fraud": ["fraudulent", "fraud flag"], "fraud_type": ["fraud category"],
                     "detection_method": ["detection source"], "confidence_score": ["confidence", "model score"]},
    "alerts": {"alert_type": ["alert category"], "severity": ["priority", "urgency"], "status": ["alert status"],
               "alert_timestamp": ["created date"], "risk_score": ["risk score"]},
}


def semantic_table(df: DataFrame, table: str = "transactions") -> DataFrame:
    """Rows of a model table under business names; the kind is kept in column metadata."""
    return df.select(*[F.col(column).alias(name, metadata={"kind": kind})
                       for name, column, kind in SEMANTIC_MODEL[table]])


SEMANTIC_TABLE_SQL = """
SELECT transaction_id, account_id, merchant_id, transaction_type, channel, location_city,
  location_country, device_type, status AS transaction_status,
  transaction_timestamp AS transaction_date, amount
FROM txns
"""


def enriched_transactions(txns: DataFrame, accounts: DataFrame, customers: DataFrame,
                          merchants: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per distinct transaction with account, customer, merchant and label attached."""
    lab = current_labels(labels, ("label_id", "labeled_at", "is_fraud", "fraud_type"))
    acc = accounts.select("account_id", "customer_id", "account_type",
                          F.col("status").alias("account_status"))
    cust = customers.select("customer_id", "customer_name", "customer_segment", "risk_score")
    mer = merchants.select("merchant_id", "merchant_name", "category", "risk_rating")
    tx = distinct_transactions(txns).select(
        "transaction_id", "account_id", "merchant_id", "transaction_timestamp", "amount",
        "channel", "location_country", F.col("status").alias("transaction_status"))
    return (tx.join(acc, "account_id", "left").join(cust, "customer_id", "left")
            .join(mer, "merchant_id", "left")
            .join(lab.select("transaction_id", "is_fraud", "fraud_type"), "transaction_id", "left")
            .select("transaction_id", "account_id", "merchant_id", "transaction_timestamp",
                    "amount", "channel", "location_country", "transaction_status",
                    "customer_id", "account_type", "account_status", "customer_name",
                    "customer_segment", "risk_score", "merchant_name", "category",
                    "risk_rating", "is_fraud", "fraud_type"))


ENRICHED_TRANSACTIONS_SQL = f"""
WITH {distinct_txns_cte()}, {latest_label_cte()}
SELECT t.transaction_id, t.account_id, t.merchant_id, t.transaction_timestamp, t.amount, t.channel,
  t.location_country, t.status AS transaction_status, a.customer_id, a.account_type,
  a.status AS account_status, c.customer_name, c.customer_segment, c.risk_score, m.merchant_name,
  m.category, m.risk_rating, cur.is_fraud, cur.fraud_type
FROM dt t LEFT JOIN accounts a ON t.account_id = a.account_id
LEFT JOIN customers c ON a.customer_id = c.customer_id
LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
LEFT JOIN cur ON t.transaction_id = cur.transaction_id
"""

AGGREGATES = {
    "sum": F.sum, "avg": F.avg, "min": F.min, "max": F.max, "count": F.count,
    "count_distinct": F.count_distinct,
    "count_if": lambda c: F.count_if(F.coalesce(c, F.lit(False))),
}


def measures_by(wide: DataFrame, dims: list[str], measures: dict[str, tuple[str, str]],
                time_column: str | None = None, time_grain: str | None = None,
                where: Column | None = None) -> DataFrame:
    """Aggregate named facts of a wide table by dimensions, optional time grain and filter.

    ``measures`` maps an output name to (aggregation, column), for example
    ``{"fraud_amount": ("sum", "amount")}``; aggregations are those of
    ``AGGREGATES``. ``time_grain`` ('day', 'week', 'month', 'quarter', 'year')
    truncates ``time_column`` into a leading ``period`` column.
    """
    df = wide if where is None else wide.where(where)
    keys = [F.col(d) for d in dims]
    if time_grain:
        keys.insert(0, F.date_trunc(time_grain, F.col(time_column)).cast("timestamp_ntz")
                    .alias("period"))
    aggs = [AGGREGATES[fn](F.col(col)).alias(name) for name, (fn, col) in measures.items()]
    return df.groupBy(*keys).agg(*aggs)


DEFAULT_MEASURES = {"transactions": ("count", "transaction_id"),
                    "total_amount": ("sum", "amount"),
                    "fraud_transactions": ("count_if", "is_fraud")}

MEASURES_BY_SQL = f"""
WITH e AS ({ENRICHED_TRANSACTIONS_SQL})
SELECT CAST(date_trunc('month', transaction_timestamp) AS TIMESTAMP) AS period, channel, customer_segment,
  COUNT(transaction_id) AS transactions, CAST(SUM(amount) AS DECIMAL(22,2)) AS total_amount,
  COUNT(*) FILTER (WHERE is_fraud) AS fraud_transactions
FROM e GROUP BY 1, 2, 3
"""


# What can be measured, what it can be grouped by, and the ids that lead from a table to its parents.
FACTS = {"customers": ["risk_score"], "accounts": ["balance", "credit_limit"], "txns": ["amount"],
         "merchants": ["risk_rating"], "fraud_labels": ["confidence_score"], "alerts": ["risk_score"]}
CATEGORIES = {
    "customers": ["customer_segment", "state", "country"],
    "accounts": ["account_type", "currency", "status"],
    "txns": ["transaction_type", "channel", "location_country", "device_type", "status"],
    "merchants": ["category", "is_verified"],
    "fraud_labels": ["is_fraud", "fraud_type", "detection_method"],
    "alerts": ["alert_type", "severity", "status"],
}
PARENTS = {"accounts": {"customers": "customer_id"},
           "txns": {"accounts": "account_id", "merchants": "merchant_id"},
           "fraud_labels": {"txns": "transaction_id"}, "alerts": {"txns": "transaction_id"}}


def with_categories(tables: dict[str, DataFrame], name: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of a table with its own and all its parents' categories, as text in
    columns named ``table.column``. Every row stays once; missing parents give NULL."""
    parents = PARENTS.get(name, {})
    rows = tables[name].select(*dict.fromkeys([*keep, *parents.values()]),
                               *[F.col(c).cast("string").alias(f"{name}.{c}") for c in CATEGORIES[name]])
    for parent, key in parents.items():
        rows = rows.join(with_categories(tables, parent, [key]), key, "left")
    return rows


def facts_by_dimension(tables: dict[str, DataFrame]) -> DataFrame:
    """Every fact by every category it can reach, each at its own grain: a balance counts once per
    account, however many transactions the account has.

    ``tables`` holds the six model tables under the names of ``FACTS``. A table's rows are read
    once for all its categories and added up before the shuffle, which so carries only totals.
    """
    tables = tables | {"txns": distinct_transactions(tables["txns"])}
    results = []
    for name, facts in FACTS.items():
        rows = with_categories(tables, name, facts)
        dims = [c for c in rows.columns if "." in c]
        pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"`{d}`").alias("value")) for d in dims])
        sums = rows.select(*facts, F.explode(pairs).alias("by")).groupBy("by.dimension", "by.value").agg(
            F.count("*").alias("row_count"),
            *[F.struct(F.lit(f"{name}.{f}").alias("fact"), F.count(f).alias("filled_count"),
                       F.sum(f).cast("decimal(25,2)").alias("total")).alias(f) for f in facts])
        results.append(sums.withColumn("of", F.explode(F.array(*facts))).select(
            "of.fact", "dimension", "value", "row_count", "of.filled_count", "of.total"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def _facts_sql() -> str:
    """One grouped SELECT for each fact and category over the tables' joins."""
    joins = {"customers": "customers", "merchants": "merchants",
             "accounts": "accounts LEFT JOIN customers ON customers.customer_id = accounts.customer_id"}
    above = ("LEFT JOIN accounts ON accounts.account_id = txns.account_id "
             "LEFT JOIN customers ON customers.customer_id = accounts.customer_id "
             "LEFT JOIN merchants ON merchants.merchant_id = txns.merchant_id")
    joins["txns"] = f"dt AS txns {above}"
    for child in ("fraud_labels", "alerts"):
        joins[child] = f"{child} LEFT JOIN dt AS txns ON txns.transaction_id = {child}.transaction_id {above}"
    selects = [
        f"SELECT '{name}.{fact}' AS fact, '{table}.{column}' AS dimension, "
        f"CAST({table}.{column} AS VARCHAR) AS value, COUNT(*) AS row_count, "
        f"COUNT({name}.{fact}) AS filled_count, CAST(SUM({name}.{fact}) AS DECIMAL(25,2)) AS total "
        f"FROM {source} GROUP BY ALL"
        for name, source in joins.items() for fact in FACTS[name]
        for table, columns in CATEGORIES.items() if table == name or f"JOIN {table} " in source
        or f"dt AS {table} " in source for column in columns]
    return f"WITH {distinct_txns_cte()} " + " UNION ALL ".join(selects)


FACTS_BY_DIMENSION_SQL = _facts_sql()
