import pytest

from fraudlens.operators import reports as R
from fraudlens.plans import reports as P
from tests.oracle import assert_same

CASES = [
    (P.transaction_summary, R.TRANSACTION_SUMMARY_SQL, False),
    (P.daily_fraud_metrics, R.DAILY_FRAUD_METRICS_SQL, True),
    (P.daily_fraud_metrics_exact, R.DAILY_FRAUD_METRICS_EXACT_SQL, True),
    (P.merchant_risk, R.MERCHANT_RISK_SQL, True),
    (P.total_fraud_amount, R.TOTAL_FRAUD_AMOUNT_SQL, False),
    (P.fraud_rate_by_channel, R.FRAUD_RATE_BY_CHANNEL_SQL, True),
    (P.high_risk_customers, R.HIGH_RISK_CUSTOMERS_SQL, True),
    (P.monthly_fraud_trend, R.MONTHLY_FRAUD_TREND_SQL, True),
    (P.fraud_count_by_name, R.FRAUD_COUNT_BY_NAME_SQL, True),
    (P.overall_fraud_rate, R.OVERALL_FRAUD_RATE_SQL, False),
    (P.table_row_counts, R.TABLE_ROW_COUNTS_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, which, query, sql, ordered):
    path = request.getfixturevalue(which)
    assert_same(query(spark, path), path, sql, ordered=ordered)
