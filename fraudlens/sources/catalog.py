"""The fraud model as catalog objects: a database, six typed tables and three views.

Tables are Parquet tables with the declared types and comments; Parquet does
not enforce NOT NULL, keys or lengths, which is why ``operators.quality``
reports violations. Views are the three reporting queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.kpis import ntz
from fraudlens.operators.semantic import SYNONYMS
from fraudlens.sources.tables import MODEL_TABLES, TABLES
from fraudlens.sources.views import REPORTING_VIEWS

# Comments stored with each table.
TABLE_COMMENTS = {
    "customers": "Customer master data",
    "accounts": "Customer accounts",
    "merchants": "Merchants that accept payments",
    "transactions": "Money movements on accounts",
    "fraud_labels": "Fraud verdicts per transaction",
    "alerts": "Alert cases raised for review",
}

# Values a column takes when a row omits it (explicit NULLs stay NULL).
DEFAULTS = {
    "customers": {"country": "'USA'", "created_at": "NOW", "risk_score": "0",
                  "is_active": "true"},
    "accounts": {"currency": "'USD'", "balance": "0", "opened_date": "NOW",
                 "status": "'Active'", "is_primary": "false"},
    "merchants": {"country": "'USA'", "risk_rating": "1", "is_verified": "false",
                  "registered_date": "NOW"},
    "transactions": {"currency": "'USD'", "status": "'Completed'"},
    "fraud_labels": {"is_fraud": "false", "labeled_at": "NOW"},
    "alerts": {"alert_timestamp": "NOW", "severity": "'Medium'", "status": "'Open'"},
}


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if absent and make it current."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    spark.catalog.setCurrentDatabase(name)


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Remove the database and everything in it."""
    spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")


def create_tables(spark: SparkSession, db: str) -> None:
    """(Re)create the six typed, commented Parquet tables, empty."""
    for name in MODEL_TABLES:
        schema = TABLES[name][1]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        spark.sql(f"CREATE TABLE `{db}`.`{name}` ({cols}) USING parquet "
                  f"COMMENT '{TABLE_COMMENTS[name]}'")


def apply_defaults(df: DataFrame, table: str, as_of=None) -> DataFrame:
    """Add the table's omitted columns with their defaults, in table order.

    ``NOW`` defaults take ``as_of`` (a fixed time keeps loads repeatable) or the
    current time. Columns present in ``df``, NULLs included, are kept as given.
    """
    schema = TABLES[table][1]
    now = ntz(as_of) if as_of is not None else F.localtimestamp().cast("timestamp_ntz")
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        else:
            default = DEFAULTS.get(table, {}).get(f.name)
            value = now if default == "NOW" else (F.expr(default) if default else F.lit(None))
            cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append(df: DataFrame, db: str, table: str, as_of=None) -> None:
    """Insert rows by column name, filling omitted columns with their defaults."""
    apply_defaults(df, table, as_of).write.mode("append").insertInto(f"`{db}`.`{table}`")


def register_views(spark: SparkSession, db: str) -> None:
    """Store the three reporting views in the database, over its tables."""
    for name, (comment, sql) in REPORTING_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` COMMENT '{comment}' AS {sql.format(db=f'`{db}`')}")


def deploy_dataset(spark: SparkSession, tables: dict[str, DataFrame], db: str, folder: str) -> DataFrame:
    """Fill database ``db`` with the six tables and the reporting views, and list what it holds.

    Rows are written under ``folder``, new for every deployment; only then do the tables point to
    them, so readers of an earlier deployment keep its files. Column comments carry the words that
    people use for a column. Returns object_name, object_type, column_count, row_count and comment.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    for name in MODEL_TABLES:
        schema = TABLES[name][1]
        tables[name].select(*schema.names).write.parquet(f"{folder}/{name}")
        words = {c: f" COMMENT 'Also called: {', '.join(known)}'" for c, known in SYNONYMS[name].items()}
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}{words.get(f.name, '')}" for f in schema.fields)
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        spark.sql(f"CREATE TABLE `{db}`.`{name}` ({columns}) USING parquet LOCATION '{folder}/{name}' "
                  f"COMMENT '{TABLE_COMMENTS[name]}'")
    register_views(spark, db)
    rows = None
    for name, kind in [*((n, "TABLE") for n in MODEL_TABLES), *((n, "VIEW") for n in REPORTING_VIEWS)]:
        held = spark.table(f"`{db}`.`{name}`")
        comment = spark.catalog.getTable(f"`{db}`.`{name}`").description
        row = held.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("object_name"), F.lit(kind).alias("object_type"),
            F.lit(len(held.columns)).alias("column_count"), "row_count", F.lit(comment).alias("comment"))
        rows = row if rows is None else rows.union(row)
    return rows


def list_objects(spark: SparkSession, db: str) -> DataFrame:
    """Tables and views of the database, with their kind."""
    tables = spark.sql(f"SHOW TABLES IN `{db}`").select(F.col("tableName").alias("name"))
    views = spark.sql(f"SHOW VIEWS IN `{db}`").select(F.col("viewName").alias("name"), F.lit("VIEW").alias("kind"))
    return (tables.join(views.distinct(), "name", "left")
            .select("name", F.coalesce("kind", F.lit("TABLE")).alias("kind")))
