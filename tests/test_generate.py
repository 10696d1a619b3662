import json
from fraudlens.operators.quality import orphan_keys
from fraudlens.plans import jobs
from fraudlens.sources.tables import load


def test_generate_job_reports_checks(spark, odd_dir):
    rows = jobs.generate_sample_dataset(spark, odd_dir).collect()
    checks = {(r.check, r.item): r.value for r in rows}
    assert checks[("row_count", "TRANSACTIONS")] == str(load(spark, odd_dir).txns
                                                         .select("transaction_id").distinct().count())
    assert ("fraud_rate", "Overall Fraud Rate") in checks


def test_dashboard_panels(spark, sf001):
    rows = jobs.refresh_dashboard(spark, sf001).collect()
    panels = {r.panel for r in rows}
    assert panels == {"kpis", "daily_trend", "fraud_by_channel", "high_risk_customers", "recent_alerts"}
    kpi = [json.loads(r.payload) for r in rows if r.panel == "kpis"]
    assert len(kpi) == 1 and kpi[0]["total_transactions"] > 0
    assert sum(r.panel == "recent_alerts" for r in rows) == 50
