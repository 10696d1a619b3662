"""Schemas of the fraud model and loading of its tables.

The model has six tables (customers, accounts, merchants, transactions,
fraud_labels, alerts) plus inputs around it: ``txn_landing``, raw CSV
lines of newly arrived transactions, and ``access_log``, reads of the data.
``card_auths`` holds card authorisations, approved or declined.
The transactions table is stored under the file name ``txns``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()


def _fields(*specs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in specs])


CUSTOMERS = _fields(
    ("customer_id", S), ("customer_name", S), ("email", S), ("phone", S), ("address", S),
    ("city", S), ("state", S), ("postal_code", S), ("country", S), ("date_of_birth", T.DateType()),
    ("created_at", NTZ), ("customer_segment", S), ("risk_score", T.DecimalType(10, 2)),
    ("is_active", T.BooleanType()),
)
ACCOUNTS = _fields(
    ("account_id", S), ("customer_id", S), ("account_type", S), ("account_number", S),
    ("currency", S), ("balance", T.DecimalType(15, 2)), ("credit_limit", T.DecimalType(15, 2)),
    ("opened_date", NTZ), ("status", S), ("is_primary", T.BooleanType()),
)
MERCHANTS = _fields(
    ("merchant_id", S), ("merchant_name", S), ("category", S), ("mcc_code", S), ("city", S),
    ("country", S), ("risk_rating", T.DecimalType(5, 2)), ("is_verified", T.BooleanType()),
    ("registered_date", NTZ),
)
TRANSACTIONS = _fields(
    ("transaction_id", S), ("account_id", S), ("merchant_id", S), ("transaction_timestamp", NTZ),
    ("amount", T.DecimalType(12, 2)), ("currency", S), ("transaction_type", S), ("channel", S),
    ("description", S), ("location_city", S), ("location_country", S),
    ("latitude", T.DecimalType(10, 6)), ("longitude", T.DecimalType(10, 6)), ("device_type", S),
    ("ip_address", S), ("status", S), ("reference_id", S),
)
FRAUD_LABELS = _fields(
    ("label_id", S), ("transaction_id", S), ("is_fraud", T.BooleanType()), ("fraud_type", S),
    ("confidence_score", T.DecimalType(5, 2)), ("detection_method", S), ("labeled_at", NTZ),
    ("labeled_by", S), ("notes", S),
)
ALERTS = _fields(
    ("alert_id", S), ("transaction_id", S), ("account_id", S), ("customer_id", S),
    ("alert_timestamp", NTZ), ("alert_type", S), ("severity", S), ("status", S),
    ("description", S), ("risk_score", T.DecimalType(5, 2)), ("resolved_at", NTZ),
    ("resolved_by", S), ("resolution_notes", S),
)
TXN_LANDING = T.StructType(
    [T.StructField("file_name", S, True), T.StructField("line_number", T.LongType(), True)]
    + [T.StructField(f.name, S, True) for f in TRANSACTIONS.fields]
)
ACCESS_LOG = _fields(
    ("access_id", T.LongType()), ("user_name", S), ("object_name", S), ("access_ts", NTZ),
    ("rows_read", T.LongType()),
)

CARD_AUTHS = _fields(
    ("auth_id", T.LongType()), ("account_id", S), ("merchant_id", S), ("auth_timestamp", NTZ),
    ("amount", T.DecimalType(12, 2)), ("status", S), ("decline_reason", S),
    ("device_id", T.LongType()),
)

# Model table name -> (file name, schema).  The six model tables come first.
MODEL_TABLES = ("customers", "accounts", "merchants", "transactions", "fraud_labels", "alerts")
TABLES = {
    "customers": ("customers", CUSTOMERS),
    "accounts": ("accounts", ACCOUNTS),
    "merchants": ("merchants", MERCHANTS),
    "transactions": ("txns", TRANSACTIONS),
    "fraud_labels": ("fraud_labels", FRAUD_LABELS),
    "alerts": ("alerts", ALERTS),
    "txn_landing": ("txn_landing", TXN_LANDING),
    "access_log": ("access_log", ACCESS_LOG),
    "card_auths": ("card_auths", CARD_AUTHS),
}


def table_path(path: str, name: str) -> str:
    """Location of a model table's Parquet data under a dataset folder."""
    file_name = TABLES[name][0] if name in TABLES else name
    return f"{path.rstrip('/')}/{file_name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table of a dataset folder with its declared schema."""
    return spark.read.schema(TABLES[name][1]).parquet(table_path(path, name))


@dataclass
class FraudTables:
    """The tables of one dataset, read lazily on first use."""

    spark: SparkSession
    path: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name)
        return self._cache[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @property
    def txns(self) -> DataFrame:
        return self.table("transactions")

    @property
    def fraud_labels(self) -> DataFrame:
        return self.table("fraud_labels")

    @property
    def alerts(self) -> DataFrame:
        return self.table("alerts")

    @property
    def txn_landing(self) -> DataFrame:
        return self.table("txn_landing")

    @property
    def access_log(self) -> DataFrame:
        return self.table("access_log")

    @property
    def card_auths(self) -> DataFrame:
        return self.table("card_auths")


def load(spark: SparkSession, path: str) -> FraudTables:
    """Open the dataset stored under ``path`` (one Parquet folder per table)."""
    return FraudTables(spark, path)
