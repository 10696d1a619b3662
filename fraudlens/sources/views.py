"""The reporting views as Spark SQL, to be stored in a database.

They return what the queries of the same names in ``operators.reports`` return. Transactions are
added up per account or merchant before they meet its row, so that a busy merchant is combined
before the shuffle. ``{db}`` stands for the database.
"""

from __future__ import annotations


def _rate(part: str, whole: str, places: int) -> str:
    """100 * part / whole rounded half-up in integers; NULL without a whole."""
    unit = 10 ** places
    return (f"CAST(CAST(({200 * unit} * {part} + {whole}) div (2 * nullif({whole}, 0)) AS DECIMAL(38,0)) / {unit} "
            f"AS DECIMAL(10,{places}))")


_MEASURES = """count(t.transaction_id) AS n, sum(t.amount) AS amount,
    min(t.transaction_timestamp) AS first_at, max(t.transaction_timestamp) AS last_at,
    count_if(l.is_fraud) AS frauds, sum(t.amount) FILTER (WHERE l.is_fraud) AS fraud_amount
  FROM {db}.transactions t LEFT JOIN {db}.fraud_labels l ON t.transaction_id = l.transaction_id"""

# 4 decimals more than the amounts have, so twice the units times 10,000 before halving.
_MEAN = """CAST(CAST((CAST(s.amount * 100 AS DECIMAL(38,0)) * 20000 + s.n) div (2 * nullif(s.n, 0)) AS DECIMAL(38,0))
    / 1000000 AS DECIMAL(16,6))"""

TRANSACTION_SUMMARY = f"""
WITH per_account AS (SELECT t.account_id, {_MEASURES} GROUP BY t.account_id),
s AS (SELECT a.customer_id, sum(p.n) AS n, sum(p.amount) AS amount, min(first_at) AS first_at, max(last_at) AS last_at,
        sum(frauds) AS frauds, sum(fraud_amount) AS fraud_amount
      FROM {{db}}.accounts a JOIN per_account p ON a.account_id = p.account_id GROUP BY a.customer_id)
SELECT c.customer_id, c.customer_name, c.customer_segment, c.risk_score AS customer_risk_score,
  coalesce(s.n, 0) AS total_transactions, CAST(s.amount AS DECIMAL(22,2)) AS total_amount,
  {_MEAN} AS avg_transaction_amount, s.first_at AS first_transaction, s.last_at AS last_transaction,
  coalesce(s.frauds, 0) AS fraud_count, CAST(coalesce(s.fraud_amount, 0) AS DECIMAL(22,2)) AS fraud_amount,
  {_rate("s.frauds", "s.n", 2)} AS fraud_rate_pct
FROM {{db}}.customers c LEFT JOIN s ON c.customer_id = s.customer_id
"""

DAILY_FRAUD_METRICS = f"""
WITH d AS (
  SELECT CAST(t.transaction_timestamp AS DATE) AS transaction_date, count(*) AS n, sum(t.amount) AS amount,
    count_if(l.is_fraud) AS frauds, sum(t.amount) FILTER (WHERE l.is_fraud) AS fraud_amount,
    count(DISTINCT a.alert_id) AS alerts, count_if(a.severity = 'Critical') AS critical,
    count_if(a.severity = 'High') AS high, count_if(a.status = 'Resolved') AS resolved
  FROM {{db}}.transactions t LEFT JOIN {{db}}.fraud_labels l ON t.transaction_id = l.transaction_id
  LEFT JOIN {{db}}.alerts a ON t.transaction_id = a.transaction_id
  GROUP BY CAST(t.transaction_timestamp AS DATE))
SELECT transaction_date, n AS total_transactions, CAST(amount AS DECIMAL(22,2)) AS total_amount,
  frauds AS fraud_transactions, CAST(coalesce(fraud_amount, 0) AS DECIMAL(22,2)) AS fraud_amount,
  {_rate("frauds", "n", 4)} AS fraud_rate_pct, alerts AS alert_count, critical AS critical_alerts,
  high AS high_alerts, resolved AS resolved_alerts
FROM d
"""

MERCHANT_RISK = f"""
WITH s AS (SELECT t.merchant_id, {_MEASURES} WHERE t.merchant_id IS NOT NULL GROUP BY t.merchant_id)
SELECT m.merchant_id, m.merchant_name, m.category, m.risk_rating, m.is_verified,
  coalesce(s.n, 0) AS total_transactions, CAST(s.amount AS DECIMAL(22,2)) AS total_volume,
  coalesce(s.frauds, 0) AS fraud_count, CAST(coalesce(s.fraud_amount, 0) AS DECIMAL(22,2)) AS fraud_volume,
  {_rate("s.frauds", "s.n", 2)} AS fraud_rate_pct
FROM {{db}}.merchants m LEFT JOIN s ON m.merchant_id = s.merchant_id
"""

# Name: what it holds, and its SQL.
REPORTING_VIEWS = {
    "transaction_summary": ("Transactions and fraud of every customer, idle ones included", TRANSACTION_SUMMARY),
    "daily_fraud_metrics": ("Transactions, fraud and alerts of every day", DAILY_FRAUD_METRICS),
    "merchant_risk": ("Volume and fraud of every merchant, idle ones included", MERCHANT_RISK),
}
