import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.operators.features import FEATURES
from cardrisk.plans import model_jobs as jobs
from cardrisk.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    ("class_balance", jobs.class_balance, jobs.CLASS_BALANCE_SQL),
    ("split_by_class", jobs.split_by_class, jobs.SPLIT_BY_CLASS_SQL),
    ("balanced_weights", jobs.balanced_weights, jobs.BALANCED_WEIGHTS_SQL),
    ("percentile_rules", jobs.percentile_rules, jobs.PERCENTILE_RULES_SQL),
    ("rule_baseline_metrics", jobs.rule_baseline_metrics, jobs.RULE_BASELINE_METRICS_SQL),
    ("standardize_features", jobs.standardize_features, jobs.STANDARDIZE_FEATURES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, name, job, sql):
    assert_same(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_stratified_split_sizes_and_reproducibility(spark, sf_dir):
    a = jobs.stratified_split(spark, sf_dir)
    got = {(r.Class, r.split): r["count"] for r in a.groupBy("Class", "split").count().collect()}
    sizes = {r.Class: r["count"] for r in read_table(spark, sf_dir, "labelled_features").groupBy("Class").count().collect()}
    for cls, n in sizes.items():
        assert got.get((cls, "test"), 0) == int(0.2 * n + 0.5)
        assert got.get((cls, "train"), 0) == n - int(0.2 * n + 0.5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.stratified_split(spark, sf_dir)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_resample_hits_the_rate_exactly(spark, sf_dir):
    out = jobs.resample_to_rate(spark, sf_dir)
    n = read_table(spark, sf_dir, "labelled_features").count()
    assert out.count() == n and out.select("draw").distinct().count() == n
    assert out.where(F.col("Class") == 1).count() == int(0.03 * n + 0.5)
    src = read_table(spark, sf_dir, "labelled_features").select("row_id", "Class")
    assert out.join(src, ["row_id", "Class"], "left_anti").count() == 0


def test_smote_adds_balancing_synthetic_rows(spark, sf_dir):
    out = jobs.smote(spark, sf_dir)
    counts = {(r.Class, r.synthetic): r["count"] for r in out.groupBy("Class", "synthetic").count().collect()}
    m, p = counts[(0, False)], counts[(1, False)]
    assert counts[(1, True)] == m - p
    synth = out.where("synthetic")
    assert synth.where((F.col("gap") < 0) | (F.col("gap") >= 1)).count() == 0
    pos = out.where(~F.col("synthetic") & (F.col("Class") == 1)).select(F.col("row_id").alias("neighbour_row_id"),
                                                                       F.col("V1").alias("nv1"))
    src = out.where(~F.col("synthetic")).select(F.col("row_id").alias("source_row_id"), F.col("V1").alias("sv1"))
    check = synth.join(pos, "neighbour_row_id").join(src, "source_row_id")
    bad = check.where(F.abs(F.col("V1") - (F.col("sv1") + F.col("gap") * (F.col("nv1") - F.col("sv1")))) > 1e-9)
    assert check.count() == m - p and bad.count() == 0


def test_models_score_every_test_row(spark, sf_dir):
    tests = jobs.stratified_split(spark, sf_dir).where("split = 'test'").count()
    for job in (jobs.logistic_regression, jobs.random_forest):
        out = job(spark, sf_dir)
        assert out.count() == tests
        assert out.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_compare_and_report(spark, sf_dir):
    cmp = {r.measure: r for r in jobs.compare_models(spark, sf_dir).collect()}
    assert set(cmp) == {"precision", "recall", "f1", "rule_f1_vs_forest_pct"}
    assert cmp["rule_f1_vs_forest_pct"].best is None
    report = jobs.model_report(spark, sf_dir).collect()
    assert sorted(r.model for r in report) == ["logistic_regression", "random_forest", "rule_based"]
    assert all(r.total_transactions == 600 and r.test_set_size == 120 for r in report)


def test_split_rows_are_dealt_evenly_to_tasks(spark):
    rows = spark.range(4000).coalesce(1).select(F.col("id").alias("row_id"), *[F.rand(1).alias(f) for f in FEATURES], (F.col("id") % 9 == 0).cast("int").alias("Class"))
    for side in jobs.divided(rows):
        shares = [r["count"] for r in side.groupBy(F.spark_partition_id()).count().collect()]
        assert len(shares) >= 4 and max(shares) < 0.4 * sum(shares)
