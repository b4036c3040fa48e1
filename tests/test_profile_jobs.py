import pytest
from pyspark.sql import functions as F

from cardrisk.operators import baseline, history
from cardrisk.plans import profile_jobs as jobs
from cardrisk.sources.sinks import materialized
from cardrisk.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    ("attach_profiles", jobs.attach_profiles, jobs.ATTACH_PROFILES_SQL),
    ("spend_baseline", jobs.spend_baseline, jobs.SPEND_BASELINE_SQL),
    ("anomaly_scores", jobs.anomaly_scores, jobs.ANOMALY_SCORES_SQL),
    ("velocity_weighted_score", jobs.velocity_weighted_score, jobs.VELOCITY_WEIGHTED_SCORE_SQL),
    ("running_label_shares", jobs.running_label_shares, jobs.RUNNING_LABEL_SHARES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_spend_baseline_over_many_segments(spark, sf_dir):
    """Cards continuing across many segment boundaries resolve to the same averages."""
    spark.conf.set("spark.sql.shuffle.partitions", "48")
    try:
        assert_same(jobs.spend_baseline(spark, sf_dir), sf_dir, jobs.SPEND_BASELINE_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_velocity_score_moves_rows_once(spark, sf_dir):
    plan = jobs.velocity_weighted_score(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(card_number") == 1 and "txn_records" in plan


def test_velocity_score_of_odd_rows(spark, tmp_path):
    """Repeats count once, rows without card or time not at all, and missing amounts or categories add nothing."""
    # Made-up rows for the test: six payments of one card within ten minutes, the first of them recorded twice.
    rows = [(f"t{i}", "a", f"2026-01-01T01:5{4 + i}:00", None, None) for i in range(5)]
    rows += [("t5", "a", "2026-01-01T01:59:30", 6000.0, "Electronics"), rows[0], ("b", "b", "2026-01-01T02:00:00", float("nan"), "")]
    rows += [("x", None, "2026-01-01T02:00:00", 9000.0, "Electronics"), ("y", "a", "2026-02-30T02:00:00", 9000.0, "Electronics")]
    spark.createDataFrame(rows, "transaction_id string, card_number string, timestamp string, amount double, merchant_category string").selectExpr(
        "*", "'US' as country").write.parquet(f"{tmp_path}/txn_records.parquet")
    spark.createDataFrame([("Jewelry", "category", "high")], "name string, kind string, tier string").write.parquet(f"{tmp_path}/risk_lists.parquet")
    found = {r["transaction_id"]: (round(r["velocity_score"], 3), r["velocity_label"]) for r in jobs.velocity_weighted_score(spark, str(tmp_path)).collect()}
    assert found == {**{f"t{i}": (0.0, "LEGIT") for i in range(5)}, "t5": (1.0, "FRAUD"), "b": (0.0, "LEGIT")}


def test_step_matches_column_expression(spark):
    # Made-up (average, amount) pairs, including null, NaN and capped amounts.
    pairs = [(0.0, 10.0), (100.0, None), (100.0, float("nan")), (4990.0, 90000.0), (12.345, 1.005), (-5.0, 3.0)]
    df = spark.createDataFrame(pairs, "a double, x double")
    got = [r[0] for r in df.select(baseline.spend_step_column(F.col("a"), F.col("x"))).collect()]
    want = [baseline.step(a, x) for a, x in pairs]
    assert got == pytest.approx(want)


def test_profile_state_follows_history(spark, sf_dir):
    state = jobs.card_profile_state(spark, sf_dir)
    rows = jobs.spend_baseline(spark, sf_dir)
    assert state.count() == state.select("card_number").distinct().count()
    assert state.agg(F.sum("txn_count")).first()[0] == rows.count()
    last = rows.groupBy("card_number").agg(
        F.max_by("avg_after", F.struct("event_time", "sequence_index", "transaction_id")).alias("want")
    )
    joined = state.join(last, "card_number")
    assert joined.where(F.col("avg_amount") != F.col("want")).count() == 0
    profiles = read_table(spark, sf_dir, "card_profiles").select("card_number")
    assert profiles.join(state, "card_number", "left_anti").count() == 0


def test_score_with_profiles_uses_card_scores(spark, sf_dir):
    scored = jobs.score_with_profiles(spark, sf_dir)
    anomalies = jobs.anomaly_scores(spark, sf_dir)
    assert scored.count() == anomalies.count()
    assert scored.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert scored.where(F.col("is_fraud") != (F.col("fraud_label") == "FRAUD")).count() == 0


def test_records_that_differ_in_which_country_is_null_stay_two_rows(spark, sf_dir):
    record = read_table(spark, sf_dir, "txn_records").where("card_number is not null and country is not null").limit(1)
    fixed = record.withColumn("home_country", F.col("country"))
    swapped = fixed.withColumn("country", F.lit(None).cast("string")).unionByName(fixed.withColumn("home_country", F.lit(None).cast("string")))
    ties = history.card_rows(swapped).select(history.TIE).distinct()
    assert ties.count() == 2


@pytest.mark.parametrize("amounts", [[7.0], [9000.0], [19.99, 20.01], [-1e30, 5.0], [float("inf"), 3.0]])
def test_a_long_run_of_one_card_is_reported_briefly(amounts):
    """Amounts that never bring two runs of the average together still leave a short report and the exact end."""
    run, start, want = baseline.Continued(-1e30, 5000.0), 123.45, 123.45
    for i in range(20_000):
        run.add(amounts[i % len(amounts)])
        want = baseline.step(want, amounts[i % len(amounts)])
    report = {"amounts": run.amounts, "possible": list(run.ends), "ends": list(run.ends.values())}
    assert len(run.amounts) < 1000 and len(run.ends) < 20
    assert baseline.Continued.end(report, start) == want


def test_records_with_swapped_nulls_keep_one_average_each(spark, sf_dir):
    record = read_table(spark, sf_dir, "txn_records").where("card_number is not null and country is not null").limit(1)
    fixed = record.withColumn("home_country", F.col("country"))
    swapped = fixed.withColumn("country", F.lit(None).cast("string")).unionByName(fixed.withColumn("home_country", F.lit(None).cast("string")))
    rows = history.card_rows(swapped)
    start = baseline.card_start(rows, read_table(spark, sf_dir, "card_profiles"))
    assert baseline.with_spend_baseline(rows, start).count() == 2


def test_scoring_carries_only_columns_that_scores_are_made_of(spark, small_dir):
    carried = set(jobs.scored_against_profiles(spark, small_dir).columns)
    assert not carried & {"timestamp", "produced_at", "v1", "v2", "v3", "producer_label", "anomaly_score"}


def card_rows_of(spark, cards: int, each: int):
    """Made-up history rows: ``each`` per card, a minute apart."""
    rows = spark.range(cards * each).select(
        F.format_string("card-%04d", (F.col("id") / each).cast("int")).alias("card_number"), F.timestamp_seconds(F.col("id") * 60).alias("event_time"),
        F.col("id").alias("sequence_index"), F.col("id").cast("string").alias("transaction_id"), (F.col("id") * 37 % 1009 / 7).alias("amount"),
        *[F.lit("x").alias(c) for c in ("merchant_category", "merchant", "country")], F.lit("0").alias("actual_class"))
    return rows.withColumns({"_amt_key": F.col("amount"), history.TIE: F.col("sequence_index")})


@pytest.fixture
def written(monkeypatch):
    """The number of rows of each table that histories and averages are written to."""
    sizes = []

    def write(df, name, lasting=False):
        table = materialized(df, name, lasting)
        sizes.append(table.count())
        return table

    for module in (history, baseline, jobs):
        monkeypatch.setattr(module, "materialized", write)
    return sizes


def test_profile_states_write_one_row_per_card(spark, written):
    rows = card_rows_of(spark, 300, 20)
    profiles = spark.createDataFrame([], "card_number string, home_country string, avg_amount double, usual_categories array<string>")
    assert jobs.profile_state(rows, baseline.card_start(rows, profiles)).agg(F.sum("txn_count")).first()[0] == 6000
    assert sum(written) <= 300 + 8 * 20  # cards, and the rows of one more card per segment


def test_one_card_over_many_segments_ends_like_a_walk(spark):
    rows = card_rows_of(spark, 2, 1500)
    start = spark.createDataFrame([("card-0000", 80.0), ("card-0001", 4000.0)], "card_number string, start_avg_amount double")
    start = start.join(rows.groupBy("card_number").agg(F.min(history.order_key()).alias("_first_key")), "card_number")
    got = {r.card_number: r for r in baseline.spend_ends(rows, start, partitions=16).collect()}
    for card, average in (("card-0000", 80.0), ("card-0001", 4000.0)):
        amounts = [r.amount for r in rows.where(F.col("card_number") == card).orderBy("sequence_index").collect()]
        for amount in amounts:
            average = baseline.step(average, amount)
        assert (got[card].avg_after, got[card].recent_amounts, got[card].txn_count) == (average, amounts[-5:], 1500)


def test_scores_write_each_history_row_once_more(spark, small_dir, written):
    scored = jobs.score_with_profiles(spark, small_dir).count()
    assert written.count(scored) == 2  # the distinct rows, and those with their averages


def test_only_fresh_rows_continue_a_profile(spark, written):
    rows = card_rows_of(spark, 50, 20)
    profiles = spark.createDataFrame([], "card_number string, home_country string, avg_amount double, usual_categories array<string>")
    earlier = rows.where("sequence_index % 20 < 19")
    stored = jobs.profile_state(earlier, baseline.card_start(earlier, profiles)).localCheckpoint()
    written.clear()
    moved = jobs.continue_profiles(rows, profiles, stored)
    assert jobs.differing_profiles(moved, jobs.profile_state(rows, baseline.card_start(rows, profiles))).count() == 0
    assert written[0] == 50 and moved.agg(F.sum("new_txns")).first()[0] == 50


def test_histories_are_not_joined_to_find_their_ends(spark, monkeypatch):
    rows = card_rows_of(spark, 5, 20).localCheckpoint()
    profiles = spark.createDataFrame([("card-0001", "GB", 70.0, ["Food"])], "card_number string, home_country string, avg_amount double, usual_categories array<string>")
    start, plans = baseline.card_start(rows, profiles).localCheckpoint(), []
    monkeypatch.setattr(baseline, "materialized", lambda df, name: plans.append(df._jdf.queryExecution().analyzed().toString()) or materialized(df, name))
    assert baseline.spend_ends(rows, start).agg(F.sum("txn_count")).first()[0] == 100
    assert plans and not any("Join" in plan for plan in plans)


def test_old_history_is_passed_over_before_cards_are_compared(spark):
    rows = card_rows_of(spark, 50, 20)
    since = rows.where("sequence_index % 20 < 19 and card_number <> 'card-0007'").groupBy("card_number").agg(F.max("event_time").alias("_since"))
    near = jobs._maybe_fresh(rows, since)
    assert near.columns == rows.columns and near.count() == 49 + 20  # the last row of each known card, and all of the new one
