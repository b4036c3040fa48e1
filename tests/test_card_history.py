from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import history
from cardrisk.plans import card_history as jobs
from tests.oracle import assert_same

CASES = [
    ("card_activity", jobs.card_activity, jobs.CARD_ACTIVITY_SQL),
    ("recent_amounts", jobs.recent_amounts, jobs.RECENT_AMOUNTS_SQL),
    ("card_velocity", jobs.card_velocity, jobs.CARD_VELOCITY_SQL),
    ("fraud_bursts", jobs.fraud_bursts, jobs.FRAUD_BURSTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_hot_card_split_over_many_segments(spark, sf_dir):
    """With many small segments a card crosses several boundaries; results must not change."""
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert_same(jobs.recent_amounts(spark, sf_dir), sf_dir, jobs.RECENT_AMOUNTS_SQL)
        assert_same(jobs.fraud_bursts(spark, sf_dir), sf_dir, jobs.FRAUD_BURSTS_SQL)
        assert_same(jobs.card_velocity(spark, sf_dir), sf_dir, jobs.CARD_VELOCITY_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_run_split_by_partition_boundary(spark, tmp_path):
    """A burst that straddles a segment boundary is still one run."""
    # Made-up rows for the test: one card, FRAUD every 10 s, then a 40 s gap.
    times = [f"2026-01-01T00:00:{s:02d}" for s in (0, 10, 20, 30, 40, 50)] + ["2026-01-01T00:01:30"]
    rows = [
        (f"t{i}", 10.0, "m", "c", "card-1", "US", "US", ts, 0.0, 0.0, 0.0, 0.0, 1, 0.0, "FRAUD", i)
        for i, ts in enumerate(times)
    ]
    cols = ["transaction_id", "amount", "merchant", "merchant_category", "card_number", "country", "home_country",
            "timestamp", "produced_at", "v1", "v2", "v3", "actual_class", "anomaly_score", "producer_label",
            "sequence_index"]
    folder = str(tmp_path)
    spark.createDataFrame(rows, cols).write.parquet(f"{folder}/txn_records.parquet")
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    try:
        out = jobs.fraud_bursts(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [(r.burst_size, r.total_amount) for r in out] == [(6, 60.0)]
    acts = jobs.card_activity(spark, folder).orderBy("sequence_index").collect()
    assert [r.prior_txns for r in acts] == list(range(7))
    assert acts[-1].seconds_since_last == 40.0 and acts[-1].rapid is False
    assert acts[0].seconds_since_last is None and acts[0].rapid is False


def test_velocity_moves_rows_once(spark, sf_dir):
    plan = jobs.card_velocity(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Sort ") == 1 and "txn_records" in plan


@pytest.mark.parametrize("in_one_shuffle", [True, False])
def test_trailing_count_over_slice_edges(spark, in_one_shuffle):
    """Counts go on from one time slice to the next, also before 1970; repeats count once and rows without card or time not at all."""
    # Made-up rows for the test, around where slices of two hours meet.
    steps = [-600.000001, -600, -599.5, -1, -0.000001, 0, 0, 0.5, 599.999999, 600, 600.000001, 1200]
    times = [start + timedelta(seconds=s) for start in (datetime(2026, 1, 1, 2), datetime(1969, 12, 31, 22)) for s in steps]
    rows = [(f"{card}{i}", card, t.isoformat(timespec="microseconds"), 1.0) for card in ("a", "b") for i, t in enumerate(times)]
    odd = [("x", None, rows[0][2], 1.0), ("y", "a", None, 1.0), ("z", "a", "not a time", 1.0), (None, "", rows[0][2], None)]
    records = spark.createDataFrame(rows + rows[3:9] + odd + odd, "transaction_id string, card_number string, timestamp string, amount double")
    found = history.with_trailing_count(history.card_rows(records, trailing=600 if in_one_shuffle else None), 600)
    within = lambda t: sum(t - timedelta(seconds=600) <= other <= t for other in times)
    expected = [(row[0], within(t)) for row, t in zip(rows, times * 2)] + [(None, 1)]
    assert sorted(((r["transaction_id"], r["txns_in_window"]) for r in found.collect()), key=str) == sorted(expected, key=str)
