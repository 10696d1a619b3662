"""Datasets of any size that resemble a given one but hold none of its people.

``profile`` counts combinations of categories, and how unevenly accounts and merchants are used. It
holds no id, name, contact or exact amount, and does not grow with the rows. ``generate`` makes new
tables from a profile alone: each combination gives its share of the new rows, and references follow
the measured use, so that a merchant with a tenth of all transactions has a counterpart.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions.model import distinct_transactions
from fraudlens.operators.generate import copy_id, invented
from fraudlens.operators.kpis import AS_OF, BANDS, ntz
from fraudlens.operators.quality import ALLOWED_RANGES

# Columns whose combinations are counted, and number columns counted by size class.
CATEGORIES = {
    "customers": ["customer_segment", "state", "country", "is_active"],
    "accounts": ["account_type", "currency", "status", "is_primary"],
    "merchants": ["category", "mcc_code", "country", "is_verified"],
    "transactions": ["transaction_type", "channel", "location_country", "currency", "device_type", "status"],
}
NUMBERS = {"customers": ["risk_score"], "accounts": ["balance", "credit_limit"], "merchants": ["risk_rating"],
           "transactions": ["amount"]}
# Each reference from one table to another: (table, id, table it leads to).
REFERENCES = [("accounts", "customer_id", "customers"), ("transactions", "account_id", "accounts"),
              ("transactions", "merchant_id", "merchants")]
REPORTED = {"customers": ["customer_segment"], "accounts": ["account_type"], "merchants": ["category"],
            "transactions": ["transaction_type", "channel", "location_country"]}
BLOCK = 1 << 16
ROWS_PER_TASK = 1 << 20


def size_class(value: Column) -> Column:
    """The bound nearer to zero of a number's class in the series 1, 2, 5, 10, 20, 50 and so on."""
    size = F.abs(value.cast("double"))
    power = F.pow(F.lit(10.0), F.floor(F.log10(size)))
    lead = F.when(size / power >= 5, 5).when(size / power >= 2, 2).otherwise(1)
    return F.when(value == 0, F.lit(0.0)).when(value.isNotNull(), F.signum(value.cast("double")) * power * lead)


def usage(rows: DataFrame, key: str) -> DataFrame:
    """How unevenly rows refer to ``key``: ids and rows per class of use. The busiest id is a class of
    its own (-1), the others are classed by the power of two below their rows; NULL ids by NULL."""
    used = rows.groupBy(key).agg(F.count("*").alias("n"))
    busiest = used.where(F.col(key).isNotNull()).agg(F.max(F.struct("n", key))[key].alias("_busiest"))
    use = F.when(F.col(key) == F.col("_busiest"), -1).when(F.col(key).isNotNull(), F.floor(F.log2("n")).cast("int"))
    return used.crossJoin(F.broadcast(busiest)).groupBy(use.alias("use")).agg(
        F.count("*").alias("ids"), F.sum("n").alias("rows"))


def profile(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The profile of customers, accounts, merchants and transactions, as small tables."""
    tables = tables | {"transactions": distinct_transactions(tables["transactions"])}
    out = {name: tables[name].groupBy(*CATEGORIES[name], *[size_class(F.col(c)).alias(c) for c in NUMBERS[name]])
           .agg(F.count("*").alias("rows")) for name in CATEGORIES}
    for table, key, _ in REFERENCES:
        out[f"{table}_{key}"] = usage(tables[table], key)
    moment = F.col("transaction_timestamp")
    out["months"] = tables["transactions"].groupBy(F.trunc(F.to_date(moment), "MM").alias("value")).agg(F.count("*").alias("rows"))
    out["hours"] = tables["transactions"].groupBy(F.hour(moment).alias("value")).agg(F.count("*").alias("rows"))
    return out


def _chance(key: Column, what: str) -> Column:
    """A repeatable draw from 0 up to 1."""
    return F.pmod(F.xxhash64(key, F.lit(what)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _below(key: Column, what: str, n: int | Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(what)), F.lit(n) if isinstance(n, int) else n)


def _weighted(chance: Column, choices: list[tuple[int, Column]]) -> Column:
    """One of a few weighted columns."""
    total, upto, chosen = sum(w for w, _ in choices), 0, None
    for weight, value in choices:
        upto += weight
        hit = chance < F.lit(upto / total)
        chosen = F.when(hit, value) if chosen is None else chosen.when(hit, value)
    return F.lit(None) if chosen is None else chosen


def _refer(key: Column, what: str, classes: list, parents: int, factor: Decimal) -> Column:
    """The number of the parent that a row refers to, NULL for none.

    Each class of use has its share of the rows and a range of parents, grown by ``factor`` and at
    least so wide that none of them outdoes the busiest parent, which stays one. Classes that find
    no parents left share those of the others.
    """
    top = max([c["rows"] for c in classes if c["use"] == -1], default=1)
    choices, first = [], 0
    for c in sorted(classes, key=lambda c: (c["use"] is None, c["use"] != -1, -(c["use"] or 0))):
        if c["use"] is None or not parents:
            choices.append((c["rows"], F.lit(None).cast("long")))
            continue
        size = 1 if c["use"] == -1 else max(int(c["ids"] * factor), -(-c["rows"] // top))
        start = first if first < parents else min(1, parents - 1)
        size = min(size if first < parents else parents, parents - start)
        choices.append((c["rows"], F.lit(start) + _below(key, what + " id", size)))
        first += size
    return _weighted(_chance(key, what), choices)


def _rows(cells: DataFrame, given: int, new: int) -> DataFrame:
    """``new`` rows numbered from 0 in ``_n``, each combination in its share. A common combination is
    cut into blocks, which many tasks fill."""
    order = Window.orderBy(*[c for c in cells.columns if c != "rows"]).rowsBetween(Window.unboundedPreceding, 0)
    share = lambda c: F.call_function("div", c.cast("decimal(38,0)") * F.lit(new), F.lit(max(given, 1)))
    upto = F.sum("rows").over(order)
    spans = cells.select("*", share(upto - F.col("rows")).alias("_from"), share(upto).alias("_to")).where("_from < _to")
    blocks = spans.withColumn("_block", F.explode(F.sequence(
        F.call_function("div", F.col("_from"), F.lit(BLOCK)), F.call_function("div", F.col("_to") - 1, F.lit(BLOCK)))))
    first, last = F.greatest("_from", F.col("_block") * BLOCK), F.least("_to", (F.col("_block") + 1) * BLOCK) - 1
    return (blocks.repartition(new // ROWS_PER_TASK + 1, "_block")
            .withColumn("_n", F.explode(F.sequence(first, last))).drop("rows", "_from", "_to", "_block"))


def _number(table: str, column: str, key: Column, kind: str) -> Column:
    """A value drawn evenly from its size class, within the range that the column allows."""
    low = F.col(column)
    # The class from 2 reaches up to 5, the others up to twice their bound.
    lead = F.abs(low) / F.pow(F.lit(10.0), F.floor(F.log10(F.abs(low))))
    width = F.when(F.round(lead) == 2, F.abs(low) * 1.5).otherwise(F.abs(low))
    value = F.floor((F.abs(low) + _chance(key, column) * width) * 100 + 1e-6) / 100
    limit = ALLOWED_RANGES.get((table, column), (None, None))[1]
    if limit is not None:
        value = F.least(value, F.greatest(F.abs(low), F.lit(float(limit))))
    return F.when(low == 0, F.lit(0.0)).otherwise(F.signum(low) * value).cast(kind)


def generate(known: dict[str, DataFrame], factor: float, seed: str, as_of=AS_OF) -> dict[str, DataFrame]:
    """Customers, accounts, merchants and transactions, each ``factor`` times as many rows as the
    profiled table, rounded down. ``seed`` sets all ids: a new one for each dataset keeps them apart."""
    factor, n = Decimal(str(factor)), F.col("_n")
    given = {t: known[t].agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0] for t in CATEGORIES}
    new = {t: int(rows * factor) for t, rows in given.items()}
    ids = lambda table, number: copy_id(F.lit(seed), number, table)
    refers = {}
    for table, column, parent in REFERENCES:
        to = _refer(n, f"{seed} {column}", known[f"{table}_{column}"].collect(), new[parent], factor)
        refers[column] = F.when(to.isNotNull(), ids(parent, to))
    before = lambda what, days: F.timestamp_add("SECOND", -_below(n, f"{seed} {what}", days * 86400) - 1, ntz(as_of))
    text, none = lambda c: c.cast("string"), F.lit(None).cast("string")
    key = lambda table: F.concat(F.lit(f"{seed} {table} "), text(n))
    number = lambda table, column, kind: _number(table, column, key(table), kind).alias(column)
    make = {t: _rows(known[t], given[t], new[t]) for t in CATEGORIES}

    k = key("customers")
    name = [invented(k, "given", 2), invented(k, "family", 3)]
    customers = make["customers"].select(
        ids("customers", n).alias("customer_id"), F.concat_ws(" ", *name).alias("customer_name"),
        F.lower(F.concat(name[0], F.lit("."), F.substring(ids("customers", n), 1, 13), F.lit("@example.com"))).alias("email"),
        F.format_string("555-01%02d", _below(k, "phone", 100)).alias("phone"),
        F.concat(text(_below(k, "house", 400) + 1), F.lit(" "), invented(k, "street", 3), F.lit(" Street")).alias("address"),
        invented(k, "city", 3).alias("city"), "state",
        F.lpad(text(_below(k, "postal", 100_000)), 5, "0").alias("postal_code"), "country",
        F.date_sub(F.to_date(ntz(as_of)), (_below(k, "age", 22_000) + 6_600).cast("int")).alias("date_of_birth"),
        before("created", 1800).alias("created_at"), "customer_segment",
        number("customers", "risk_score", "decimal(10,2)"), "is_active")
    k = key("accounts")
    accounts = make["accounts"].select(
        ids("accounts", n).alias("account_id"), refers["customer_id"].alias("customer_id"), "account_type",
        F.lpad(text(_below(k, "number", 10_000_000_000)), 10, "0").alias("account_number"), "currency",
        number("accounts", "balance", "decimal(15,2)"), number("accounts", "credit_limit", "decimal(15,2)"),
        before("opened", 3000).alias("opened_date"), "status", "is_primary")
    k = key("merchants")
    merchants = make["merchants"].select(
        ids("merchants", n).alias("merchant_id"),
        F.concat(invented(k, "name", 3), F.lit(" "), F.coalesce("category", F.lit("Trading"))).alias("merchant_name"),
        "category", "mcc_code", invented(k, "city", 3).alias("city"), "country",
        number("merchants", "risk_rating", "decimal(5,2)"), "is_verified", before("registered", 2000).alias("registered_date"))
    k = key("transactions")
    choices = {unit: [(r["rows"], F.lit(r["value"])) for r in sorted(known[unit].collect(), key=lambda r: r["value"])]
               for unit in ("months", "hours")}
    month = _weighted(_chance(k, "month"), choices["months"]).cast("date")
    day = F.date_add(month, _below(k, "day", F.day(F.last_day(month))).cast("int")).cast("timestamp_ntz")
    seconds = _weighted(_chance(k, "hour"), choices["hours"]).cast("int") * 3600 + _below(k, "second", 3600)
    transactions = make["transactions"].select(
        ids("transactions", n).alias("transaction_id"), refers["account_id"].alias("account_id"),
        refers["merchant_id"].alias("merchant_id"), F.timestamp_add("SECOND", seconds, day).alias("transaction_timestamp"),
        number("transactions", "amount", "decimal(12,2)"), "currency", "transaction_type", "channel",
        none.alias("description"), none.alias("location_city"), "location_country",
        F.lit(None).cast("decimal(10,6)").alias("latitude"), F.lit(None).cast("decimal(10,6)").alias("longitude"),
        "device_type",
        F.concat_ws(".", F.lit("10"), *[text(_below(k, f"ip{i}", 254) + 1) for i in range(3)]).alias("ip_address"),
        "status", none.alias("reference_id"))
    return {"customers": customers, "accounts": accounts, "merchants": merchants, "transactions": transactions}


def _value_counts(known: dict[str, DataFrame]) -> DataFrame:
    """Rows of a profiled dataset per reported column and value."""
    amount = F.col("amount")
    band = F.lit(BANDS[-1][1])
    for _, name, _, upto in reversed(BANDS[:-1]):
        band = F.when(amount < upto, name).otherwise(band)
    merchant = F.when(F.col("use") < 0, "busiest").when(F.col("use") >= 0, "other")
    parts = [(known[t], f"{t}.{c}", F.col(c)) for t, columns in REPORTED.items() for c in columns]
    parts += [(known["transactions"], "transactions.amount", band),
              (known["transactions_merchant_id"], "transactions.merchant_id", merchant)]
    out = None
    for rows, column, value in parts:
        part = rows.groupBy(value.alias("value")).agg(F.sum("rows").alias("n"))
        part = part.select(F.lit(column.replace("transactions.", "txns.")).alias("column_name"), "value", "n")
        out = part if out is None else out.unionByName(part)
    return out


def resemblance(given: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Rows per column and value in two profiled datasets, side by side."""
    none = F.lit(0).cast("long")
    both = _value_counts(given).select("column_name", "value", F.col("n").alias("given_count"), none.alias("new_count"))
    both = both.unionByName(_value_counts(new).select("column_name", "value", none.alias("given_count"),
                                                      F.col("n").alias("new_count")))
    return both.groupBy("column_name", "value").agg(F.sum("given_count").alias("given_count"),
                                                    F.sum("new_count").alias("new_count"))
