"""Small builders for the DuckDB SQL that states what a query returns.

The SQL constants beside each query are written for DuckDB over the stored
tables, registered as views under their file names (``txns`` for the
transactions). They double as executable documentation and as test oracles.
"""

from __future__ import annotations


def pct(n: str, d: str, scale: int = 2) -> str:
    """SQL for 100 * n / d rounded half-up to ``scale`` places, exact; NULL when d is 0."""
    factor = 2 * 100 * 10 ** scale
    step = "0." + "0" * (scale - 1) + "1"
    return (f"CAST(CAST((({factor} * CAST({n} AS HUGEINT) + ({d})) // (2 * NULLIF({d}, 0))) "
            f"AS DECIMAL(38,0)) * {step} AS DECIMAL({8 + scale},{scale}))")


def latest_label_cte(name: str = "cur") -> str:
    """A CTE named ``name``: one current label per transaction."""
    return (f"{name} AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id "
            f"ORDER BY labeled_at DESC NULLS LAST, label_id DESC) AS rn FROM fraud_labels "
            f"WHERE transaction_id IS NOT NULL) WHERE rn = 1)")


def distinct_txns_cte(name: str = "dt") -> str:
    """A CTE named ``name``: one row per transaction_id."""
    return (f"{name} AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id "
            f"ORDER BY transaction_id) AS rn_t FROM txns) WHERE rn_t = 1)")


def micros(ts: str) -> str:
    return f"epoch_us({ts})"
