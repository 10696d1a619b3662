import math
import re

import pyarrow.parquet as pq
import pytest

from fraudlens.operators import quality, sampling, semantic
from fraudlens.plans import quality as P
from tests.oracle import assert_same, duckdb_rows

CASES = [
    (P.duplicate_keys, quality.DUPLICATE_KEYS_SQL),
    (P.orphan_keys, quality.ORPHAN_KEYS_SQL),
    (P.column_violations, quality.COLUMN_VIOLATIONS_SQL),
    (P.domain_violations, quality.DOMAIN_VIOLATIONS_SQL),
    (P.semantic_table, semantic.SEMANTIC_TABLE_SQL),
    (P.enriched_transactions, semantic.ENRICHED_TRANSACTIONS_SQL),
    (P.measures_by, semantic.MEASURES_BY_SQL),
    (P.sample_transactions, sampling.SAMPLE_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    path = request.getfixturevalue(which)
    assert_same(query(spark, path), path, sql)


def test_quality_checks_find_planted_problems(spark, odd_dir):
    assert P.duplicate_keys(spark, odd_dir).where("table_name = 'txns'").count() > 0
    assert P.orphan_keys(spark, odd_dir).count() > 0
    assert P.domain_violations(spark, odd_dir).where("column_name = 'channel'").count() > 0


EMAIL = re.compile(r"^[^@ ]+@[^@ ]*\.[^@ ]*$")
PHONE = re.compile(r"^[0-9 +()\-]+$")
V4 = re.compile(r"^\d{1,3}(\.\d{1,3}){3}$")
V6 = re.compile(r"^[0-9A-Fa-f:]+$")


def _kinds(v: str):
    v = v.strip(" ")
    out = set()
    if EMAIL.match(v):
        out.add("email")
    digits = sum(ch.isdigit() and ch.isascii() for ch in v)
    if PHONE.match(v) and 10 <= digits <= 15:
        out.add("phone")
    if (V4.match(v) and all(int(p) <= 255 for p in v.split("."))) or (V6.match(v) and v.count(":") >= 2):
        out.add("ip")
    return out


def test_sensitive_columns_match_python(spark, odd_dir):
    got = {(r.table_name, r.column_name, r.pattern): (r.match_count, r.non_null_count)
           for r in P.sensitive_columns(spark, odd_dir).collect()}
    want = {}
    for table in ["customers", "accounts", "merchants", "txns", "fraud_labels", "alerts"]:
        pdf = pq.read_table(f"{odd_dir}/{table}.parquet").to_pandas()
        for c in pdf.columns:
            if pdf[c].dtype != object or not pdf[c].dropna().map(lambda x: isinstance(x, str)).all():
                continue
            values = pdf[c].dropna()
            counts = {}
            for v in values:
                for k in _kinds(v):
                    counts[k] = counts.get(k, 0) + 1
            for k, n in counts.items():
                want[(table, c, k)] = (n, len(values))
    assert got == want
    assert ("customers", "email", "email") in got


def test_approx_daily_customers_within_bounds(spark, sf001):
    got = {r.transaction_date: r for r in P.approx_daily_affected_customers(spark, sf001).collect()}
    from fraudlens.functions.sqltext import distinct_txns_cte, latest_label_cte
    _, exact = duckdb_rows(sf001, f"""
        WITH {distinct_txns_cte()}, {latest_label_cte()}
        SELECT CAST(t.transaction_timestamp AS DATE), COUNT(*), COUNT(DISTINCT a.customer_id),
          COUNT(DISTINCT a.customer_id) FILTER (WHERE cur.is_fraud)
        FROM dt t JOIN accounts a ON t.account_id = a.account_id
        LEFT JOIN cur ON t.transaction_id = cur.transaction_id
        WHERE a.customer_id IS NOT NULL GROUP BY 1""")
    assert len(exact) == len(got)
    for day, n, active, affected in exact:
        r = got[day]
        assert r.transactions == n
        for est, true in ((r.active_customers, active), (r.affected_customers, affected)):
            assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_approx_quantiles_rank_bound(spark, odd_dir):
    rows = P.approx_amount_quantiles_by_channel(spark, odd_dir).collect()
    _, amounts = duckdb_rows(odd_dir, "SELECT DISTINCT transaction_id, channel, amount FROM txns")
    by = {}
    for _, ch, a in amounts:
        by.setdefault(ch, []).append(a)
    assert len(rows) == len(by)
    for r in rows:
        values = sorted(by[r.channel])
        n = len(values)
        assert r.transactions == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= target or hi - 0.01 * n <= target
            assert min(abs(k - target) for k in range(lo, hi + 1)) <= 0.01 * n + 1e-9
