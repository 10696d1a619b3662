"""Questions over the semantic model: any fact by any category, month and filter.

The tables form a tree of to-one links, so exactly one path of joins leads from a fact to whatever a
question names. A path that goes down, say from accounts to their transactions, repeats rows. Each
branch is therefore reduced to its distinct answers per link before it is joined: an account with
a million online purchases meets its balance once, under 'Online'.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.model import distinct_transactions
from fraudlens.functions.sqltext import distinct_txns_cte
from fraudlens.operators.semantic import PARENTS

ROW_IDS = {"customers": "customer_id", "accounts": "account_id", "merchants": "merchant_id",
           "txns": "transaction_id", "fraud_labels": "label_id", "alerts": "alert_id"}


@dataclass(frozen=True)
class Question:
    """``fact``, ``category`` and ``month_of`` are written ``table.column``. ``where`` maps such
    columns to conditions, which all must hold; a missing row has NULL in its columns."""

    fact: str
    category: str
    month_of: str | None = None
    where: dict[str, Callable[[Column], Column]] = field(default_factory=dict)


def _links(table: str) -> dict[str, str]:
    """Tables linked with ``table``, as its parents or children, and the id they share."""
    children = {child: ids[table] for child, ids in PARENTS.items() if table in ids}
    return PARENTS.get(table, {}) | children


def _reach(tables: dict[str, DataFrame], table: str, wanted: dict[str, tuple[str, Callable]],
           keep: list[str], came_from: str | None = None) -> DataFrame | None:
    """The ``keep`` columns of a table with the ``wanted`` ones of itself and all tables behind it;
    None when nothing wanted lies there.

    ``wanted`` maps an output name to its ``table.column`` and what to make of it.
    """
    own = {name: make(F.col(source.split(".")[1])) for name, (source, make) in wanted.items()
           if source.split(".")[0] == table}
    branches = {}
    for near, link in _links(table).items():
        if near != came_from:
            branch = _reach(tables, near, wanted, [link], table)
            if branch is not None:
                branches[near] = (link, branch)
    if not own and not branches and came_from:
        return None
    links = [link for link, _ in branches.values()]
    rows = tables[table].select(*dict.fromkeys([*keep, *links]), *[c.alias(name) for name, c in own.items()])
    for near, (link, branch) in branches.items():
        if near not in PARENTS.get(table, {}):
            branch = branch.distinct()
        rows = rows.join(branch, link, "left")
    return rows.select(*keep, *[name for name in wanted if name in rows.columns])


def answer(tables: dict[str, DataFrame], question: Question) -> DataFrame:
    """Rows, total and mean of the fact per category and month, each fact row counted once in each.

    ``tables`` holds the six model tables under the names of ``ROW_IDS``, without repeated ids.
    Fact rows that lead nowhere stay, with a NULL category. ``month`` is the first day, or NULL.
    """
    table, fact = question.fact.split(".")
    plain = lambda c: c
    wanted = {"_category": (question.category, lambda c: c.cast("string"))}
    if question.month_of:
        wanted["_month"] = (question.month_of, lambda c: F.trunc(F.to_date(c), "MM"))
    wanted |= {f"_where{k}": (source, plain) for k, source in enumerate(question.where)}
    rows = _reach({name: df.withColumn("_fact", F.col(fact)) if name == table else df for name, df in tables.items()},
                  table, wanted, [ROW_IDS[table], "_fact"])
    for k, holds in enumerate(question.where.values()):
        rows = rows.where(holds(F.col(f"_where{k}")))
    month = F.col("_month") if question.month_of else F.lit(None).cast("date")
    once = rows.select(ROW_IDS[table], "_fact", F.col("_category").alias("category"), month.alias("month")).distinct()
    total = F.sum("_fact").cast("decimal(25,2)")
    return once.groupBy("category", "month").agg(
        F.count("*").alias("fact_rows"), total.alias("total"),
        F.try_divide(total.cast("double"), F.count("_fact")).alias("mean"))


def answer_all(tables: dict[str, DataFrame], questions: dict[int, Question]) -> DataFrame:
    """The answers to numbered questions as one table; replayed transactions count once."""
    tables = tables | {"txns": distinct_transactions(tables["txns"])}
    answers = [answer(tables, q).select(F.lit(number).alias("question"), "*") for number, q in questions.items()]
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    return out


_is_true = lambda c: c == F.lit(True)
BUSINESS_QUESTIONS = {
    1: Question("txns.amount", "merchants.category", "txns.transaction_timestamp",
                {"txns.channel": lambda c: c == "Online"}),
    2: Question("accounts.balance", "customers.customer_segment", where={"accounts.status": lambda c: c == "Active"}),
    3: Question("accounts.balance", "merchants.category"),
    4: Question("alerts.risk_score", "customers.customer_segment", "alerts.alert_timestamp",
                {"fraud_labels.is_fraud": _is_true}),
    5: Question("customers.risk_score", "txns.channel", where={"fraud_labels.is_fraud": _is_true}),
}

BUSINESS_QUESTIONS_SQL = f"""
WITH {distinct_txns_cte()}, facts AS (
  SELECT DISTINCT 1 AS question, t.transaction_id AS id, t.amount AS fact, m.category AS category,
    CAST(date_trunc('month', t.transaction_timestamp) AS DATE) AS month
  FROM dt t LEFT JOIN merchants m ON m.merchant_id = t.merchant_id WHERE t.channel = 'Online'
  UNION ALL
  SELECT DISTINCT 2, a.account_id, a.balance, c.customer_segment, CAST(NULL AS DATE)
  FROM accounts a LEFT JOIN customers c ON c.customer_id = a.customer_id WHERE a.status = 'Active'
  UNION ALL
  SELECT DISTINCT 3, a.account_id, a.balance, m.category, CAST(NULL AS DATE)
  FROM accounts a LEFT JOIN dt t ON t.account_id = a.account_id LEFT JOIN merchants m ON m.merchant_id = t.merchant_id
  UNION ALL
  SELECT DISTINCT 4, x.alert_id, x.risk_score, c.customer_segment, CAST(date_trunc('month', x.alert_timestamp) AS DATE)
  FROM alerts x LEFT JOIN dt t ON t.transaction_id = x.transaction_id
  LEFT JOIN fraud_labels l ON l.transaction_id = t.transaction_id
  LEFT JOIN accounts a ON a.account_id = t.account_id LEFT JOIN customers c ON c.customer_id = a.customer_id
  WHERE l.is_fraud
  UNION ALL
  SELECT DISTINCT 5, c.customer_id, c.risk_score, t.channel, CAST(NULL AS DATE)
  FROM customers c LEFT JOIN accounts a ON a.customer_id = c.customer_id
  LEFT JOIN dt t ON t.account_id = a.account_id LEFT JOIN fraud_labels l ON l.transaction_id = t.transaction_id
  WHERE l.is_fraud)
SELECT question, category, month, COUNT(*) AS fact_rows, CAST(SUM(fact) AS DECIMAL(25,2)) AS total,
  CAST(SUM(fact) AS DOUBLE) / COUNT(fact) AS mean
FROM facts GROUP BY question, category, month
"""
