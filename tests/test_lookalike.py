"""Generated datasets resemble the profiled one, fit together and repeat none of its ids."""

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.model import distinct_transactions
from fraudlens.operators import lookalike
from fraudlens.plans import jobs
from fraudlens.sources.tables import TABLES, load


@pytest.mark.parametrize("which,factor", [("sf001", 2.5), ("odd_dir", 2.5), ("sf001", 0.3)])
def test_shares_agree_and_counts_add_up(spark, request, which, factor):
    path = request.getfixturevalue(which)
    t = load(spark, path)
    sizes = {"customers": t.customers.count(), "accounts": t.accounts.count(), "merchants": t.merchants.count(),
             "txns": distinct_transactions(t.txns).count()}
    found = {}
    for r in jobs.generate_lookalike_data(spark, path, factor).collect():
        found.setdefault(r["column_name"], {})[r["value"]] = (r["given_count"], r["new_count"])
    assert len(found) == 8
    for column, values in found.items():
        given = sizes[column.split(".")[0]]
        new = int(given * factor)
        assert (sum(g for g, _ in values.values()), sum(n for _, n in values.values())) == (given, new), column
        for value, (g, n) in values.items():
            assert abs(g / given - n / new) <= 0.02 + 2 / new ** 0.5, (column, value)
    counts = {r[0]: r[1] for r in distinct_transactions(t.txns).groupBy("channel").count().collect()}
    assert {v: g for v, (g, _) in found["txns.channel"].items() if g} == counts
    bands = distinct_transactions(t.txns).where("amount >= 1000 AND amount < 2000").count()
    assert found["txns.amount"].get("1000-2000", (0, 0))[0] == bands


def test_new_tables_fit_together_and_repeat_no_one(spark, sf001):
    t = load(spark, sf001)
    given = {name: t.table(name) for name in lookalike.CATEGORIES}
    new = {name: df.cache() for name, df in lookalike.generate(lookalike.profile(given), 2.5, "a").items()}
    for name, df in new.items():
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in TABLES[name][1]]
        key = df.columns[0]
        assert df.select(key).distinct().count() == df.count() > given[name].select(key).distinct().count()
        assert df.join(given[name], key).count() == 0
    assert new["customers"].join(given["customers"], "email").count() == 0
    assert new["customers"].select("email").distinct().count() == new["customers"].count()
    for child, key, parent in lookalike.REFERENCES:
        refers = new[child].where(F.col(key).isNotNull())
        assert refers.count() > 0 and refers.join(new[parent], key, "left_anti").count() == 0
    assert new["transactions"].where("transaction_timestamp IS NULL OR amount IS NULL").count() == 0


def test_empty_tables_give_empty_tables(spark, sf0001):
    t = load(spark, sf0001)
    new = lookalike.generate(lookalike.profile({n: t.table(n).limit(0) for n in lookalike.CATEGORIES}), 3, "a")
    assert [df.count() for df in new.values()] == [0, 0, 0, 0]


def test_size_classes(spark):
    values = [0.0, 0.01, 0.05, 1.99, 2.0, 4.99, 999.99, 1000.0, 5000.0, 10000.0, -30.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(F.round(lookalike.size_class(F.col("v")), 4))
    assert [r[0] for r in rows.collect()] == [0, 0.01, 0.05, 1, 2, 2, 500, 1000, 5000, 10000, -20, None]
