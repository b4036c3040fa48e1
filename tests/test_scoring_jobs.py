import pytest
from pyspark.sql import functions as F

from cardrisk.operators import scoring
from cardrisk.plans import profile_jobs, store_reports
from cardrisk.plans import scoring_jobs as jobs
from cardrisk.rules import RuleSet
from cardrisk.sources.sinks import materialized
from tests.oracle import assert_same

CASES = [
    ("score_transactions", jobs.score_transactions, jobs.SCORE_TRANSACTIONS_SQL),
    ("tag_risk_tiers", jobs.tag_risk_tiers, jobs.TAG_RISK_TIERS_SQL),
    ("fraud_propensity", jobs.fraud_propensity, jobs.FRAUD_PROPENSITY_SQL),
    ("suspicious_propensity", jobs.suspicious_propensity, jobs.SUSPICIOUS_PROPENSITY_SQL),
    ("conform_transactions", jobs.conform_transactions, jobs.CONFORM_TRANSACTIONS_SQL),
    ("drop_seen_transactions", jobs.drop_seen_transactions, jobs.DROP_SEEN_TRANSACTIONS_SQL),
    ("top_merchants_scored", jobs.top_merchants_scored, jobs.TOP_MERCHANTS_SCORED_SQL),
    ("rebuild_merchant_windows", jobs.rebuild_merchant_windows, jobs.REBUILD_MERCHANT_WINDOWS_SQL),
]
ORDERED = {"top_merchants_scored"}
# Copies tied on the preference key may differ elsewhere; any one may be kept.
PROJECT = {"drop_seen_transactions": ["transaction_id", "produced_at", "sequence_index"]}


def _check(spark, folder, name, job, sql):
    df = job(spark, folder)
    if name in PROJECT:
        cols = PROJECT[name]
        df = df.select(*cols)
        sql = f"SELECT {', '.join(cols)} FROM ({sql})"
    assert_same(df, folder, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    _check(spark, sf_dir, name, job, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    _check(spark, odd_dir, name, job, sql)


def test_long_risk_lists_score_batches(spark):
    """20,000 made-up names, one of them in the transaction."""
    names = spark.range(20_000).select(F.concat(F.lit("land"), "id").alias("name"), F.lit("country").alias("kind"), F.lit("high").alias("tier"))
    row = spark.createDataFrame([("land19999", "home", "Food", 1500.0, 0.0)], "country string, home_country string, merchant_category string, amount double, anomaly_score double")
    scored = scoring.score_transactions(row, RuleSet(names)).first()
    assert (scored["fraud_score"], scored["fraud_label"]) == (0.5, "SUSPICIOUS")


def same(one, other):
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


@pytest.mark.parametrize("job", [jobs.backfill_store, jobs.rebuild_merchant_windows, store_reports.batch_metrics, profile_jobs.card_profile_state])
def test_a_second_run_on_the_same_table_changes_nothing(spark, sf_dir, tmp_path, job):
    target = str(tmp_path / "table")
    first = materialized(job(spark, sf_dir, target), "first-run")
    again = job(spark, sf_dir, target)
    assert first.count() > 0 and same(first, again)
