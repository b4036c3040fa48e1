"""Model comparison jobs over the labelled feature table.

The comparison: a stratified 80/20 split (seed 42), SMOTE on the training
rows, standardisation fitted on the oversampled training rows, logistic
regression and a random forest, and the percentile rule baseline on the
unscaled test rows; each is measured on the test rows.  The SQL constants
state the deterministic results in DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from cardrisk.functions.numeric import round_binary
from cardrisk.operators import features as feat
from cardrisk.operators import models, sampling
from cardrisk.operators.features import FEATURES, ID, LABEL
from cardrisk.operators.reports import confusion_metrics
from cardrisk.operators.smote import smote as smote_rows
from cardrisk.session import work_path
from cardrisk.sources.sinks import materialized, write_table
from cardrisk.sources.tables import read_table

TEST_FRACTION = 0.2
SEED = 42
K_NEIGHBOURS = 5
RESAMPLE_RATE = 0.03

LABELLED_SCHEMA = StructType(
    [StructField(ID, LongType())]
    + [StructField(f, DoubleType()) for f in FEATURES]
    + [StructField(LABEL, IntegerType())]
)


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_features")


def read_labelled_csv(spark: SparkSession, path: str, rejects_path: str) -> DataFrame:
    """Read the labelled feature file (CSV with a header) with the fixed schema.

    Columns are matched by position.  A line is rejected when a field does
    not parse to its type, a field is missing, or Class is not 0 or 1; the
    rejected lines are written to ``rejects_path`` as they stand in the file.
    """
    lines = spark.read.text(path)
    header = lines.first()
    lines = lines.where((F.trim("value") != "") & ~F.col("value").eqNullSafe(F.lit(header and header["value"])))
    parsed = F.from_csv("value", f"{LABELLED_SCHEMA.toDDL()}, _bad string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_bad"})
    names = LABELLED_SCHEMA.fieldNames()
    whole = F.forall(F.array(*[F.col(f"row.`{n}`").isNotNull() for n in names]), lambda x: x)
    ok = F.col("row._bad").isNull() & whole & F.col(f"row.`{LABEL}`").isin(0, 1)
    tagged = materialized(lines.select("value", parsed.alias("row")).withColumn("ok", F.coalesce(ok, F.lit(False))), "labelled-read")
    tagged.where(~F.col("ok")).select("value").write.mode("overwrite").text(rejects_path)
    return tagged.where("ok").select(*[F.col(f"row.`{n}`") for n in names])


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return feat.class_balance(labelled(spark, folder))


def split_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each row's side and write each side as its own table."""
    sides = feat.split_by_class(labelled(spark, folder))
    path = work_path(spark, "class-sides")
    write_table(sides, path, ["side"])
    return spark.read.parquet(path).select(ID, LABEL, "side")


def split_rows(df: DataFrame) -> DataFrame:
    return sampling.stratified_split(df, LABEL, ID, TEST_FRACTION, SEED)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_rows(labelled(spark, folder)).select(ID, LABEL, "split")


def resample_to_rate(spark: SparkSession, folder: str) -> DataFrame:
    df = labelled(spark, folder)
    return sampling.resample_to_rate(df, LABEL, ID, df.count(), RESAMPLE_RATE, SEED)


def dealt(df: DataFrame) -> DataFrame:
    """The rows in equal shares, so that no task fits or scores most of them."""
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, ID)


def divided(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and the test rows, from one written table."""
    split = materialized(dealt(split_rows(df)), "split-rows")
    return tuple(split.where(F.col("split") == side).drop("split") for side in ("train", "test"))


def smote(spark: SparkSession, folder: str) -> DataFrame:
    return smote_rows(divided(labelled(spark, folder))[0], K_NEIGHBOURS, SEED)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    df = labelled(spark, folder)
    return feat.standardized(df, feat.fit_standardizer(df))


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    return feat.balanced_weights(labelled(spark, folder))


def percentile_rules(spark: SparkSession, folder: str) -> DataFrame:
    return feat.percentile_rules(labelled(spark, folder))


def rule_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    rules = feat.percentile_rules(labelled(spark, folder))
    return confusion_metrics(rules, F.col("prediction") == 1, F.col(LABEL)).select(
        "tp", "fp", "fn", "tn", "precision", "recall", "f1"
    )


def prepared(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(scaled oversampled train rows, scaled test rows, unscaled test rows).

    The oversampled training set is written once and read by both fits.
    """
    train, test = divided(df)
    oversampled = materialized(dealt(smote_rows(train, K_NEIGHBOURS, SEED)), "oversampled-train")
    stats = feat.fit_standardizer(oversampled)
    return feat.standardized(oversampled, stats), feat.standardized(test, stats), test


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    train, test, _ = prepared(labelled(spark, folder))
    return models.logistic_regression(train, test)


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    train, test, _ = prepared(labelled(spark, folder))
    return models.random_forest(train, test)


def comparison_metrics(train: DataFrame, test: DataFrame, raw_test: DataFrame) -> DataFrame:
    """One row of metrics for each model, written once; the arguments are those of ``prepared``."""
    lr = models.model_metrics("logistic_regression", models.logistic_regression(train, test))
    rf = models.model_metrics("random_forest", models.random_forest(train, test))
    rules = models.model_metrics("rule_based", feat.percentile_rules(raw_test), with_auc=False)
    return materialized(lr.unionByName(rf).unionByName(rules), "model-metrics", lasting=True)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return comparison_metrics(*prepared(labelled(spark, folder)))


def compare(metrics: DataFrame) -> DataFrame:
    """Best learned model per measure (ties go to logistic regression) and the rule F1 gap."""
    rows = {r["model"]: r for r in metrics.collect()}
    lr, rf, rb = rows["logistic_regression"], rows["random_forest"], rows["rule_based"]
    out = []
    for m in ("precision", "recall", "f1"):
        best = "random_forest" if rf[m] > lr[m] else "logistic_regression"
        out.append((m, best, rows[best][m]))
    gap = None if rf["f1"] == 0 else (rb["f1"] - rf["f1"]) / rf["f1"] * 100.0
    out.append(("rule_f1_vs_forest_pct", None, gap))
    df = metrics.sparkSession.createDataFrame(out, "measure string, best string, value double")
    return df.withColumn("value", F.when(F.col("measure") == "rule_f1_vs_forest_pct", round_binary(F.col("value"), 1))
                         .otherwise(F.col("value")))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    return compare(classification_metrics(spark, folder))


def report_on(df: DataFrame, path: str) -> DataFrame:
    """Compare all models on a labelled table and write the report to ``path`` as one JSON document; returns its rows."""
    facts = feat.class_balance(df).first()
    rows = prepared(df)
    tested = rows[-1].agg(F.count("*").alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")).first()
    report = comparison_metrics(*rows).select(
        "model",
        *[round_binary(F.col(c), 6).alias(c) for c in ("precision", "recall", "f1", "roc_auc")],
        F.lit(facts["total_rows"]).cast("bigint").alias("total_transactions"),
        F.lit(facts["fraud_rate_pct"]).cast("double").alias("fraud_rate_pct"),
        F.lit(tested["rows"]).cast("bigint").alias("test_set_size"),
        F.lit(tested["positives"]).cast("bigint").alias("test_positives"),
    )
    shared = ("total_transactions", "fraud_rate_pct", "test_set_size", "test_positives")
    listed = F.collect_list(F.struct("model", "precision", "recall", "f1", "roc_auc")).alias("models")
    document = report.agg(F.to_json(F.struct(*[F.first(c).alias(c) for c in shared], listed), {"ignoreNullFields": "false"}).alias("value"))
    document.coalesce(1).write.mode("overwrite").text(path)
    return report


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """The comparison end to end on the labelled feature table."""
    return report_on(labelled(spark, folder), work_path(spark, "model-report")).drop("test_positives")


def model_report_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """The same on the case file, which holds enough fraud to judge the learned models' ROC AUC."""
    return report_on(read_table(spark, folder, "labelled_cases"), work_path(spark, "model-report"))


_PCT = "quantile_cont({col}, {q}) FROM labelled_features"

PERCENTILE_RULES_SQL = f"""
WITH p AS (SELECT (SELECT {_PCT.format(col='Amount', q=0.95)}) AS a95, (SELECT {_PCT.format(col='V1', q=0.05)}) AS p_v1,
                  (SELECT {_PCT.format(col='V3', q=0.05)}) AS p_v3, (SELECT {_PCT.format(col='V14', q=0.05)}) AS p_v14)
SELECT row_id, Class, s AS rule_score, CASE WHEN s >= 0.5 THEN 1 ELSE 0 END::INTEGER AS prediction
FROM (
  SELECT row_id, Class,
    0.0::DOUBLE + CASE WHEN Amount > a95 THEN 0.3 ELSE 0.0 END::DOUBLE + CASE WHEN V1 < p_v1 THEN 0.3 ELSE 0.0 END::DOUBLE
      + CASE WHEN V3 < p_v3 THEN 0.2 ELSE 0.0 END::DOUBLE + CASE WHEN V14 < p_v14 THEN 0.2 ELSE 0.0 END::DOUBLE AS s
  FROM labelled_features, p
)
"""

RULE_BASELINE_METRICS_SQL = f"""
SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM (
  SELECT count(*) FILTER (WHERE prediction = 1 AND Class = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE prediction = 1 AND Class = 0)::BIGINT AS fp,
         count(*) FILTER (WHERE prediction = 0 AND Class = 1)::BIGINT AS fn,
         count(*) FILTER (WHERE prediction = 0 AND Class = 0)::BIGINT AS tn
  FROM ({PERCENTILE_RULES_SQL})
)
"""

CLASS_BALANCE_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(*) FILTER (WHERE Class = 1)::BIGINT AS fraud_rows,
       count(*) FILTER (WHERE Class = 0)::BIGINT AS legit_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round(100.0 * count(*) FILTER (WHERE Class = 1) / count(*), 3) END AS fraud_rate_pct
FROM labelled_features
"""

SPLIT_BY_CLASS_SQL = """
SELECT row_id, Class, CASE WHEN Class = 1 THEN 'positive' WHEN Class = 0 THEN 'negative' END AS side
FROM labelled_features
"""

BALANCED_WEIGHTS_SQL = """
SELECT Class, rows, (sum(rows) OVER ())::DOUBLE / (count(*) OVER () * rows) AS weight
FROM (SELECT Class, count(*)::BIGINT AS rows FROM labelled_features GROUP BY Class)
"""

STANDARDIZE_FEATURES_SQL = f"""
SELECT row_id, [{', '.join(f"({f} - avg({f}) OVER ()) / coalesce(nullif(stddev_pop({f}) OVER (), 0), 1)" for f in FEATURES)}]
         AS features, Class
FROM labelled_features
"""
