"""Copies of the model tables that can be shared: ids become salted tokens, personal data goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What each copy keeps: ids to replace by tokens, and columns to keep as stored. A column named in
# neither is left out, so that one added to a table later is not shared by accident.
IDS = {
    "customers": ["customer_id"],
    "accounts": ["account_id", "customer_id"],
    "merchants": ["merchant_id"],
    "transactions": ["transaction_id", "account_id", "merchant_id", "reference_id"],
    "fraud_labels": ["label_id", "transaction_id"],
    "alerts": ["alert_id", "transaction_id", "account_id", "customer_id"],
}
SHARED = {
    "customers": ["state", "country", "customer_segment", "risk_score", "is_active"],
    "accounts": ["account_type", "currency", "balance", "credit_limit", "opened_date", "status", "is_primary"],
    "merchants": ["category", "mcc_code", "country", "risk_rating", "is_verified", "registered_date"],
    "transactions": ["transaction_timestamp", "amount", "currency", "transaction_type", "channel",
                     "location_country", "device_type", "status"],
    "fraud_labels": ["is_fraud", "fraud_type", "confidence_score", "detection_method", "labeled_at"],
    "alerts": ["alert_timestamp", "alert_type", "severity", "status", "risk_score", "resolved_at"],
}


def token(value: Column, salt: str) -> Column:
    """SHA-256 of the salted value in lower-case hex; NULL for NULL. Equal values have equal tokens
    under one salt. Whoever knows the salt can test guesses, so it must stay secret."""
    return F.sha2(F.concat(F.lit(salt + "|"), value).cast("binary"), 256)


def coarse_details() -> dict[str, Column]:
    """Birth year and postal area of a customer, in place of the exact values."""
    return {"birth_year": F.year("date_of_birth"), "postal_area": F.substring("postal_code", 1, 3)}


def mask_table(rows: DataFrame, table: str, salt: str) -> DataFrame:
    """The copy of one model table. An id column such as ``account_id`` becomes ``account_token``,
    so copies join on their tokens as the tables do on their ids."""
    columns = [token(F.col(c), salt).alias(c.removesuffix("_id") + "_token") for c in IDS[table]]
    if table == "customers":
        email = F.translate(F.trim("email"), UPPER, LOWER)
        columns += [token(email, salt).alias("email_token"), *[c.alias(name) for name, c in coarse_details().items()]]
    return rows.select(*columns, *SHARED[table])


MASKED_CUSTOMERS_SQL = """
SELECT sha256('demo|' || customer_id) AS customer_token,
  sha256('demo|' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS email_token,
  CAST(year(date_of_birth) AS INTEGER) AS birth_year, substring(postal_code, 1, 3) AS postal_area,
  state, country, customer_segment, risk_score, is_active
FROM customers
"""
