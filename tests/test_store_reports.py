import pytest

from cardrisk.plans import store_reports as jobs
from tests.oracle import assert_same

CASES = [
    ("overall_stats", jobs.overall_stats, jobs.OVERALL_STATS_SQL, True),
    ("fraud_rate_by_minute", jobs.fraud_rate_by_minute, jobs.FRAUD_RATE_BY_MINUTE_SQL, True),
    ("top_merchants", jobs.top_merchants, jobs.TOP_MERCHANTS_SQL, True),
    ("label_distribution", jobs.label_distribution, jobs.LABEL_DISTRIBUTION_SQL, True),
    ("top_countries", jobs.top_countries, jobs.TOP_COUNTRIES_SQL, True),
    ("latest_transactions", jobs.latest_transactions, jobs.LATEST_TRANSACTIONS_SQL, True),
    ("latest_alerts", jobs.latest_alerts, jobs.LATEST_ALERTS_SQL, True),
    ("batch_label_counts", jobs.batch_label_counts, jobs.BATCH_LABEL_COUNTS_SQL, False),
    ("batch_metrics", jobs.batch_metrics, jobs.BATCH_METRICS_SQL, False),
    ("latency_series", jobs.latency_series, jobs.LATENCY_SERIES_SQL, True),
    ("stream_health", jobs.stream_health, jobs.STREAM_HEALTH_SQL, True),
    ("current_merchant_stats", jobs.current_merchant_stats, jobs.CURRENT_MERCHANT_STATS_SQL, False),
    ("merchant_window_stats", jobs.merchant_window_stats, jobs.MERCHANT_WINDOW_STATS_SQL, False),
    ("label_agreement", jobs.label_agreement, jobs.LABEL_AGREEMENT_SQL, False),
    ("rule_scorer_metrics", jobs.rule_scorer_metrics, jobs.RULE_SCORER_METRICS_SQL, True),
    ("rule_scorer_auc", jobs.rule_scorer_auc, jobs.RULE_SCORER_AUC_SQL, True),
    ("stamp_latency", jobs.stamp_latency, jobs.STAMP_LATENCY_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf_dir, name, job, sql, ordered):
    assert_same(job(spark, sf_dir), sf_dir, sql, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_export_json_round_trip(spark, sf_dir):
    import json

    from cardrisk.sources.tables import read_table

    lines = jobs.export_json(spark, sf_dir).collect()
    store = read_table(spark, sf_dir, "txn_store")
    assert len(lines) == store.count()
    first = json.loads(lines[0].value)
    assert set(first) == set(store.columns)
    assert isinstance(first["fraud_score"], (int, float)) and isinstance(first["processed_at"], str)
    ids = {json.loads(r.value)["transaction_id"] for r in lines}
    assert ids == {r.transaction_id for r in store.select("transaction_id").collect()}
