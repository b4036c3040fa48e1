import numpy as np
import pytest
from pyspark.sql import functions as F
from cardrisk.operators.exposure import card_exposure
from cardrisk.plans import investigation_jobs as jobs
from cardrisk.plans import profile_jobs, scoring_jobs
from tests.oracle import assert_same

CASES = [
    (jobs.common_purchase_points, jobs.COMMON_PURCHASE_POINTS_SQL), (jobs.burst_response, jobs.BURST_RESPONSE_SQL), (jobs.choose_fraud_cut, jobs.CHOOSE_FRAUD_CUT_SQL),
    (jobs.input_drift, jobs.INPUT_DRIFT_SQL),
]


@pytest.mark.parametrize("data", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, request, job, sql, data):
    folder = request.getfixturevalue(data)
    assert assert_same(job(spark, folder), folder, sql) > 0


def test_scorers_are_judged_on_the_same_rows(spark, small_dir):
    found = {r["scorer"]: r for r in jobs.backtest_scorers(spark, small_dir).collect()}
    assert set(found) == {"live_rules", "profile_rules", "velocity_rules"}
    assert len({(r["tp"] + r["fn"], r["fp"] + r["tn"]) for r in found.values()}) == 1
    classes = jobs.history.card_rows(jobs.read_table(spark, small_dir, "txn_records")).where("actual_class in (0, 1)")
    assert found["live_rules"]["tp"] + found["live_rules"]["fn"] == classes.where("actual_class = 1").count()
    flagged = classes.select("transaction_id", "card_number", "event_time", "actual_class").distinct()
    own = profile_jobs.score_with_profiles(spark, small_dir).where("fraud_label = 'FRAUD'")
    assert found["profile_rules"]["tp"] + found["profile_rules"]["fp"] == own.join(flagged.select("transaction_id").distinct(), "transaction_id", "left_semi").count()


def test_backtest_reads_the_archive_once(spark, small_dir, monkeypatch):
    read = []
    for module in (jobs, profile_jobs):
        monkeypatch.setattr(module, "read_table", lambda spark, folder, name, real=module.read_table: read.append(name) or real(spark, folder, name))
    jobs.backtest_scorers(spark, small_dir)
    assert read.count("txn_records") == 1


def test_counted_rows_give_the_same_metrics(spark):
    rows = [(0.1, 0)] * 5 + [(0.1, 1)] * 2 + [(0.7, 1)] * 4 + [(0.7, 0), (0.9, 1), (0.4, None)]
    plain = spark.createDataFrame(rows, "score double, class int")
    counted = plain.groupBy("score", "class").agg(F.count("*").alias("n"))
    flag, truth = F.col("score") > 0.5, F.col("class")
    for a, b in ((plain, counted), (plain.limit(0), counted.limit(0))):
        assert jobs.confusion_metrics(a, flag, truth).collect() == jobs.confusion_metrics(b, flag, truth, F.col("n")).collect()
        assert jobs.roc_auc(a, F.col("score"), truth == 1).collect() == jobs.roc_auc(b, F.col("score"), truth == 1, F.col("n")).collect()


def test_card_exposure_solves_its_equations(spark):
    chain = [(f"c{i}", f"m{j}") for i in range(9) for j in (i, i + 1)]  # a long way from the one defrauded card
    visits = chain + [("x", "m0"), ("y", "m0"), ("y", "m5"), ("far", "island"), ("", "m3"), ("X", "")]
    bad = {"c0", "X"}
    found = card_exposure(spark.createDataFrame([(c, m, c in bad) for c, m in visits], "card_number string, merchant string, defrauded boolean")).collect()
    cards, merchants = sorted({c for c, _ in visits}), sorted({m for _, m in visits})
    met = np.array([[(c, m) in visits for m in merchants] for c in cards], float)
    step = met / met.sum(axis=1, keepdims=True) @ (met / met.sum(axis=0)).T
    risk = dict(zip(cards, np.linalg.solve(np.eye(len(cards)) - step / 2, [0.5 * (c in bad) for c in cards])))
    assert len(found) == len(cards)
    for row in found:
        assert row["defrauded"] == (row["card_number"] in bad) and row["merchants"] == met[cards.index(row["card_number"])].sum()
        assert row["risk"] == pytest.approx(risk[row["card_number"]], rel=1e-5, abs=0)


def test_card_exposure_never_broadcasts_the_visits(spark):
    visits = spark.range(400_000).selectExpr("concat('card ', id div 2) as card_number", "concat('m', id % 7) as merchant", "id div 2 % 9 = 0 as defrauded")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "6MB")  # their files are much smaller than this, their rows larger
    try:
        assert card_exposure(visits).count() == 200_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
