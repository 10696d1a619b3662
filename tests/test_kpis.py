import pandas as pd
import pytest

from fraudlens.operators import kpis as K
from fraudlens.plans import kpis as P
from tests.oracle import assert_same

CASES = [
    (P.fraud_kpis, K.FRAUD_KPIS_SQL, False),
    (P.average_transaction_value, K.AVERAGE_TRANSACTION_VALUE_SQL, False),
    (P.alert_resolution_rate, K.ALERT_RESOLUTION_RATE_SQL, False),
    (P.high_risk_ratio, K.HIGH_RISK_RATIO_SQL, False),
    (P.detection_precision, K.DETECTION_PRECISION_SQL, False),
    (P.top_merchants_by_volume, K.TOP_MERCHANTS_BY_VOLUME_SQL, True),
    (P.repeatedly_flagged_customers, K.REPEATEDLY_FLAGGED_CUSTOMERS_SQL, False),
    (P.average_amount_by_category, K.AVERAGE_AMOUNT_BY_CATEGORY_SQL, True),
    (P.amount_fraud_correlation, K.AMOUNT_FRAUD_CORRELATION_SQL, False),
    (P.amount_band_fraud_rates, K.AMOUNT_BAND_FRAUD_RATES_SQL, True),
    (P.fraud_rate_month_over_month, K.FRAUD_RATE_MONTH_OVER_MONTH_SQL, True),
    (P.customer_risk_report, K.CUSTOMER_RISK_REPORT_SQL, True),
    (P.segment_exposure, K.SEGMENT_EXPOSURE_SQL, True),
    (P.outlier_merchants, K.OUTLIER_MERCHANTS_SQL, False),
    (P.recent_alerts, K.RECENT_ALERTS_SQL, True),
    (P.fraud_pattern_breakdown, K.FRAUD_PATTERN_BREAKDOWN_SQL, True),
    (P.access_summary, K.ACCESS_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_kpi_matches_sql(spark, request, which, query, sql, ordered):
    path = request.getfixturevalue(which)
    assert_same(query(spark, path), path, sql, ordered=ordered)


def test_outlier_merchants_not_empty_with_lower_bar(spark, sf001):
    from fraudlens.sources.tables import load
    t = load(spark, sf001)
    assert K.outlier_merchants(t.merchants, t.txns, t.fraud_labels, min_txns=5, z=0).count() > 0


def _text(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        base = v.strftime("%Y-%m-%d %H:%M:%S")
        return base if v.microsecond == 0 else f"{base}.{v.microsecond:06d}"
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


@pytest.mark.parametrize("table", ["txns", "customers", "alerts"])
def test_profile_table_matches_pandas(spark, odd_dir, table):
    import pyarrow.parquet as pq
    pdf = pq.read_table(f"{odd_dir}/{table}.parquet").to_pandas()
    name = "transactions" if table == "txns" else table
    got = {r["column_name"]: r for r in P.profile_table(spark, odd_dir, name).collect()}
    assert list(got) == list(pdf.columns)
    for i, c in enumerate(pdf.columns):
        s = pdf[c]
        r = got[c]
        assert r["ordinal"] == i + 1
        assert r["row_count"] == len(s)
        assert r["null_count"] == int(s.isna().sum())
        values = s.dropna()
        assert r["distinct_count"] == values.map(_text).nunique()
        if len(values) == 0:
            assert r["min_value"] is None and r["max_value"] is None
        elif s.dtype == object and isinstance(values.iloc[0], str):
            assert r["min_value"] == min(values) and r["max_value"] == max(values)
        else:
            assert r["min_value"] == _text(values.min()) and r["max_value"] == _text(values.max())
