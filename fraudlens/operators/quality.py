"""Data-quality checks of the six-table model.

Parquet tables do not enforce keys, NOT NULL, lengths or allowed values, so
these jobs report the rows that break them. Each check scans a table once:
one aggregate per table for counts, or one explode of only the offending
values followed by a partial aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored table names, as reported.
TABLE_NAMES = {"customers": "customers", "accounts": "accounts", "merchants": "merchants",
               "transactions": "txns", "fraud_labels": "fraud_labels", "alerts": "alerts"}

# Primary keys, plus one label per transaction.
UNIQUE_KEYS = [("customers", "customer_id"), ("accounts", "account_id"),
               ("merchants", "merchant_id"), ("transactions", "transaction_id"),
               ("fraud_labels", "label_id"), ("alerts", "alert_id"),
               ("fraud_labels", "transaction_id")]

# Declared references: (child table, child column, parent table, parent column).
REFERENCES = [("accounts", "customer_id", "customers", "customer_id"),
              ("transactions", "account_id", "accounts", "account_id"),
              ("transactions", "merchant_id", "merchants", "merchant_id"),
              ("fraud_labels", "transaction_id", "transactions", "transaction_id"),
              ("alerts", "transaction_id", "transactions", "transaction_id"),
              ("alerts", "account_id", "accounts", "account_id"),
              ("alerts", "customer_id", "customers", "customer_id")]

# Required (NOT NULL) columns of the executable schema.
REQUIRED = {
    "customers": ["customer_id", "customer_name"],
    "accounts": ["account_id", "customer_id", "account_type", "account_number"],
    "merchants": ["merchant_id", "merchant_name"],
    "transactions": ["transaction_id", "account_id", "transaction_timestamp", "amount",
                     "transaction_type"],
    "fraud_labels": ["label_id", "transaction_id"],
    "alerts": ["alert_id", "alert_type"],
}

# Declared text lengths, in characters; columns not listed are unbounded text.
LENGTH_LIMITS = {
    "customers": {"customer_id": 36, "customer_name": 100, "email": 255, "phone": 50,
                  "address": 255, "city": 100, "state": 50, "postal_code": 20, "country": 50,
                  "customer_segment": 20},
    "accounts": {"account_id": 36, "customer_id": 36, "account_type": 20, "account_number": 20,
                 "currency": 10, "status": 20},
    "merchants": {"merchant_id": 36, "merchant_name": 100, "category": 50, "mcc_code": 20,
                  "city": 100, "country": 50},
    "transactions": {"transaction_id": 36, "account_id": 36, "merchant_id": 36, "currency": 10,
                     "transaction_type": 30, "channel": 20, "description": 100,
                     "location_city": 50, "location_country": 50, "device_type": 20,
                     "ip_address": 50, "status": 20, "reference_id": 36},
    "fraud_labels": {"label_id": 36, "transaction_id": 36, "fraud_type": 50,
                     "detection_method": 50, "labeled_by": 100},
    "alerts": {"alert_id": 36, "transaction_id": 36, "account_id": 36, "customer_id": 36,
               "alert_type": 50, "severity": 20, "status": 20, "resolved_by": 100},
}

# Allowed values of the executable schema (exact, case-sensitive).
ALLOWED_VALUES = {
    ("transactions", "channel"): ["Online", "In-Store", "Mobile", "ATM", "Phone"],
    ("transactions", "transaction_type"): ["Purchase", "Withdrawal", "Transfer", "Payment",
                                           "Refund", "Deposit"],
    ("transactions", "status"): ["Completed", "Pending", "Failed"],
    ("transactions", "device_type"): ["Desktop", "Mobile", "Tablet", "POS Terminal", "ATM"],
    ("accounts", "status"): ["Active", "Inactive"],
    ("accounts", "account_type"): ["Checking", "Savings", "Credit", "Investment"],
    ("customers", "customer_segment"): ["Premium", "Standard", "Basic"],
    ("fraud_labels", "fraud_type"): ["Card-Not-Present", "Account Takeover",
                                     "Geographic Anomaly", "Velocity Attack",
                                     "Suspicious Activity"],
    ("alerts", "severity"): ["Critical", "High", "Medium", "Low"],
    ("alerts", "status"): ["Open", "Under Review", "Escalated", "Resolved", "Closed"],
}

# Inclusive numeric ranges; None leaves a side open.
ALLOWED_RANGES = {
    ("customers", "risk_score"): (0, 100),
    ("merchants", "risk_rating"): (1, 5.99),
    ("fraud_labels", "confidence_score"): (0, 100),
    ("transactions", "amount"): (0, None),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, per (table, key column)."""
    parts = [tables[t].where(F.col(k).isNotNull()).groupBy(F.col(k).alias("key_value"))
             .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
             .select(F.lit(TABLE_NAMES[t]).alias("table_name"), F.lit(k).alias("key_column"),
                     "key_value", "row_count")
             for t, k in UNIQUE_KEYS]
    return _union(parts)


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{TABLE_NAMES[t]}' AS table_name, '{k}' AS key_column, {k} AS key_value, "
    f"COUNT(*) AS row_count FROM {TABLE_NAMES[t]} WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1"
    for t, k in UNIQUE_KEYS)


def orphan_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL foreign-key values that match no parent key, with their row counts.

    Child values are counted first, so the anti-join carries one row per value.
    """
    parts = []
    for child, col, parent, pcol in REFERENCES:
        values = (tables[child].where(F.col(col).isNotNull())
                  .groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count")))
        keys = tables[parent].select(F.col(pcol).alias("key_value")).where(
            F.col("key_value").isNotNull()).distinct()
        parts.append(values.join(keys, "key_value", "left_anti").select(
            F.lit(TABLE_NAMES[child]).alias("child_table"), F.lit(col).alias("child_column"),
            "key_value", "row_count"))
    return _union(parts)


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{TABLE_NAMES[c]}' AS child_table, '{col}' AS child_column, {col} AS key_value, "
    f"COUNT(*) AS row_count FROM {TABLE_NAMES[c]} WHERE {col} IS NOT NULL AND {col} NOT IN "
    f"(SELECT {pcol} FROM {TABLE_NAMES[p]} WHERE {pcol} IS NOT NULL) GROUP BY {col}"
    for c, col, p, pcol in REFERENCES)


def _column_checks(table: str) -> list[tuple[str, str, Column]]:
    checks = [(c, "null", F.col(c).isNull()) for c in REQUIRED.get(table, [])]
    checks += [(c, "length", F.length(F.col(c)) > n) for c, n in LENGTH_LIMITS.get(table, {}).items()]
    return checks


def column_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns and over-long text, counted per table, column and check."""
    parts = []
    for table in REQUIRED:
        checks = _column_checks(table)
        agg = tables[table].agg(*[F.count_if(cond).alias(f"_{i}")
                                  for i, (_, _, cond) in enumerate(checks)])
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("check"),
                     F.col(f"_{i}").alias("violation_count"))
            for i, (c, kind, _) in enumerate(checks)])).alias("x")).select("x.*")
        parts.append(rows.select(F.lit(TABLE_NAMES[table]).alias("table_name"), "column_name",
                                 "check", "violation_count"))
    return _union(parts).where(F.col("violation_count") > 0)


def _column_violations_sql() -> str:
    parts = []
    for table in REQUIRED:
        name = TABLE_NAMES[table]
        for c in REQUIRED[table]:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, 'null' AS \"check\", "
                         f"COUNT(*) FILTER (WHERE {c} IS NULL) AS violation_count FROM {name}")
        for c, n in LENGTH_LIMITS[table].items():
            parts.append(f"SELECT '{name}', '{c}', 'length', COUNT(*) FILTER (WHERE length({c}) > {n}) "
                         f"FROM {name}")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE violation_count > 0"


COLUMN_VIOLATIONS_SQL = _column_violations_sql()


def _bad_value_checks(table: str) -> list[tuple[str, Column, Column]]:
    checks = []
    for (t, c), values in ALLOWED_VALUES.items():
        if t == table:
            checks.append((c, F.col(c).isNotNull() & ~F.col(c).isin(*values), F.col(c)))
    for (t, c), (lo, hi) in ALLOWED_RANGES.items():
        if t == table:
            bad = F.lit(False)
            if lo is not None:
                bad = bad | (F.col(c) < F.lit(lo))
            if hi is not None:
                bad = bad | (F.col(c) > F.lit(hi))
            checks.append((c, F.col(c).isNotNull() & bad, F.col(c).cast("string")))
    return checks


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside the allowed sets and ranges, counted per table, column and value."""
    parts = []
    for table in REQUIRED:
        checks = _bad_value_checks(table)
        if not checks:
            continue
        bad = F.filter(F.array(*[
            F.when(cond, F.struct(F.lit(c).alias("column_name"), text.alias("bad_value")))
            for c, cond, text in checks]), lambda x: x.isNotNull())
        rows = tables[table].select(F.explode(bad).alias("x")).select("x.*")
        parts.append(rows.groupBy("column_name", "bad_value").agg(
            F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(TABLE_NAMES[table]).alias("table_name"), "column_name", "bad_value",
                    "row_count"))
    return _union(parts)


def _domain_violations_sql() -> str:
    parts = []
    for (t, c), values in ALLOWED_VALUES.items():
        allowed = ", ".join("'" + v + "'" for v in values)
        parts.append(f"SELECT '{TABLE_NAMES[t]}' AS table_name, '{c}' AS column_name, {c} AS bad_value, "
                     f"COUNT(*) AS row_count FROM {TABLE_NAMES[t]} "
                     f"WHERE {c} IS NOT NULL AND {c} NOT IN ({allowed}) GROUP BY {c}")
    for (t, c), (lo, hi) in ALLOWED_RANGES.items():
        cond = " OR ".join(x for x in [f"{c} < {lo}" if lo is not None else "",
                                        f"{c} > {hi}" if hi is not None else ""] if x)
        parts.append(f"SELECT '{TABLE_NAMES[t]}', '{c}', CAST({c} AS VARCHAR), COUNT(*) "
                     f"FROM {TABLE_NAMES[t]} WHERE {c} IS NOT NULL AND ({cond}) GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


DOMAIN_VIOLATIONS_SQL = _domain_violations_sql()


# Patterns for values that may need protection, tested on trimmed text.
EMAIL_PATTERN = r"^[^@ ]+@[^@ ]*\.[^@ ]*$"
PHONE_PATTERN = r"^[0-9 +()\-]+$"
IPV4_PATTERN = r"^(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
IPV6_PATTERN = r"^[0-9A-Fa-f:]+$"


def _patterns(v: Column) -> dict[str, Column]:
    # Digits and colons are only counted for values that pass the cheap character test,
    # so long free-text columns are not rewritten.
    digits = F.length(F.regexp_replace(v, "[^0-9]", ""))
    colons = F.length(v) - F.length(F.regexp_replace(v, ":", ""))
    return {
        "email": v.rlike(EMAIL_PATTERN),
        "phone": F.when(v.rlike(PHONE_PATTERN), (digits >= 10) & (digits <= 15)).otherwise(False),
        "ip": v.rlike(IPV4_PATTERN) | F.when(v.rlike(IPV6_PATTERN), colons >= 2).otherwise(False),
    }


def sensitive_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Text columns holding e-mail addresses, phone numbers or IP addresses."""
    parts = []
    for table in REQUIRED:
        df = tables[table]
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs, meta = [], []
        for i, c in enumerate(cols):
            v = F.trim(F.col(c))
            aggs.append(F.count(F.col(c)).alias(f"n{i}"))
            for name, test in _patterns(v).items():
                aggs.append(F.count_if(F.coalesce(test, F.lit(False))).alias(f"{name}{i}"))
                meta.append((i, c, name))
        agg = df.agg(*aggs)
        rows = agg.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(name).alias("pattern"),
                     F.col(f"{name}{i}").alias("match_count"), F.col(f"n{i}").alias("non_null_count"))
            for i, c, name in meta])).alias("x")).select("x.*")
        parts.append(rows.select(F.lit(TABLE_NAMES[table]).alias("table_name"), "column_name",
                                 "pattern", "match_count", "non_null_count",
                                 (F.col("match_count") / F.col("non_null_count")).alias("match_share")))
    return _union(parts).where(F.col("match_count") > 0)
