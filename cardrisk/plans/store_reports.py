"""Report jobs over the scored store and the stream logs.

Each job reads its tables from ``folder`` and returns the report.  The SQL
constants state the same reports in DuckDB over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardrisk.operators import reports, scoring
from cardrisk.session import work_path
from cardrisk.sources.sinks import export_json as write_json
from cardrisk.sources.sinks import write_table
from cardrisk.sources.tables import read_table, table_exists


def overall_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_stats(read_table(spark, folder, "txn_store"))


def fraud_rate_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_rate_by_minute(read_table(spark, folder, "txn_store"))


def top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_merchants(read_table(spark, folder, "txn_store"))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.label_distribution(read_table(spark, folder, "txn_store"))


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_countries(read_table(spark, folder, "txn_store"))


def export_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store as JSON lines for the dashboard; returns the written lines.

    Decimals are written as numbers and timestamps as ISO text in UTC.
    """
    path = work_path(spark, "store-json")
    write_json(read_table(spark, folder, "txn_store"), path)
    return spark.read.text(path)


def latest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_transactions(read_table(spark, folder, "txn_store"))


def latest_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_alerts(read_table(spark, folder, "txn_store"))


def batch_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batch_label_counts(read_table(spark, folder, "txn_store"))


def batch_metrics(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The health row of each stored batch, appended to the table at ``target`` (by default a new one) unless it holds the batch."""
    path = target or work_path(spark, "batch-metrics")
    metrics = reports.batch_metrics(read_table(spark, folder, "txn_store"))
    if table_exists(spark, path):
        metrics = metrics.join(spark.read.parquet(path).select("batch_id"), "batch_id", "left_anti")
    write_table(metrics, path, replace="rows")
    return spark.read.parquet(path)


def stream_health(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stream_health(read_table(spark, folder, "batch_metrics_log"))


def latency_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latency_series(read_table(spark, folder, "batch_metrics_log"))


def current_merchant_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_merchant_stats(read_table(spark, folder, "merchant_window_log"))


def merchant_window_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.merchant_window_stats(read_table(spark, folder, "txn_store"))


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.label_agreement(read_table(spark, folder, "txn_store"))


def rule_scorer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_scorer_metrics(read_table(spark, folder, "txn_store"))


def rule_scorer_auc(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_scorer_auc(read_table(spark, folder, "txn_store"))


def stamp_latency(spark: SparkSession, folder: str) -> DataFrame:
    store = read_table(spark, folder, "txn_store")
    return scoring.stamp_latency(store).select("transaction_id", "batch_id", "processing_latency_ms")


# Half-up rounding of an exact ratio of integers n / d to k decimals, in DuckDB.
def _ratio_sql(n: str, d: str, k: int) -> str:
    scale = 10**k
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * ((2 * abs(({n})::HUGEINT) * {scale} + ({d})) "
        f"// (2 * ({d})::HUGEINT)) / {float(scale)} END)::DOUBLE"
    )


OVERALL_STATS_SQL = f"""
SELECT count(*)::BIGINT AS total,
       count_if(fraud_label = 'FRAUD')::BIGINT AS fraud,
       count_if(fraud_label = 'SUSPICIOUS')::BIGINT AS suspicious,
       count_if(fraud_label = 'LEGIT')::BIGINT AS legit,
       {_ratio_sql("100 * count_if(fraud_label = 'FRAUD')", "count(*)", 2)} AS fraud_pct,
       {_ratio_sql("sum((fraud_score * 1000)::HUGEINT)", "1000 * count(fraud_score)", 3)} AS avg_score,
       {_ratio_sql("sum((amount * 100)::HUGEINT)", "100 * count(amount)", 2)} AS avg_amount,
       max(processed_at) AS last_updated
FROM txn_store
"""

FRAUD_RATE_BY_MINUTE_SQL = f"""
SELECT * FROM (
  SELECT date_trunc('minute', processed_at) AS minute,
         count(*)::BIGINT AS total,
         count_if(fraud_label = 'FRAUD')::BIGINT AS fraud_count,
         count_if(fraud_label = 'SUSPICIOUS')::BIGINT AS suspicious_count,
         {_ratio_sql("100 * count_if(fraud_label = 'FRAUD')", "count(*)", 2)} AS fraud_pct,
         {_ratio_sql("100 * count_if(fraud_label = 'SUSPICIOUS')", "count(*)", 2)} AS suspicious_pct
  FROM txn_store GROUP BY 1 ORDER BY 1 DESC LIMIT 20
) ORDER BY minute
"""

TOP_MERCHANTS_SQL = f"""
SELECT merchant, merchant_category,
       count(*)::BIGINT AS total,
       count_if(fraud_label = 'FRAUD')::BIGINT AS fraud_count,
       count_if(fraud_label = 'SUSPICIOUS')::BIGINT AS suspicious_count,
       {_ratio_sql("100 * count_if(fraud_label = 'FRAUD')", "count(*)", 2)} AS fraud_pct,
       {_ratio_sql("sum((amount * 100)::HUGEINT)", "100 * count(amount)", 2)} AS avg_amount,
       {_ratio_sql("sum((fraud_score * 1000)::HUGEINT)", "1000 * count(fraud_score)", 3)} AS avg_score
FROM txn_store
GROUP BY merchant, merchant_category
ORDER BY fraud_count DESC, fraud_pct DESC, merchant ASC NULLS FIRST, merchant_category ASC NULLS FIRST
LIMIT 10
"""

LABEL_DISTRIBUTION_SQL = """
SELECT fraud_label, sum(c)::BIGINT AS count FROM (
  SELECT fraud_label, count(*) AS c FROM txn_store GROUP BY fraud_label
  UNION ALL SELECT * FROM (VALUES ('FRAUD', 0), ('SUSPICIOUS', 0), ('LEGIT', 0)) v(fraud_label, c)
) GROUP BY fraud_label ORDER BY count DESC, fraud_label ASC
"""

TOP_COUNTRIES_SQL = f"""
SELECT country, count(*)::BIGINT AS total,
       count_if(fraud_label = 'FRAUD')::BIGINT AS fraud_count,
       {_ratio_sql("100 * count_if(fraud_label = 'FRAUD')", "count(*)", 2)} AS fraud_pct
FROM txn_store GROUP BY country
ORDER BY fraud_count DESC, country ASC NULLS FIRST LIMIT 10
"""

LATEST_TRANSACTIONS_SQL = """
SELECT transaction_id, amount::DOUBLE AS amount, merchant, merchant_category, country,
       fraud_score::DOUBLE AS fraud_score, fraud_label, producer_label,
       anomaly_score::DOUBLE AS anomaly_score, "timestamp", processed_at
FROM txn_store ORDER BY processed_at DESC, transaction_id ASC LIMIT 20
"""

LATEST_ALERTS_SQL = """
SELECT transaction_id, amount::DOUBLE AS amount, merchant, merchant_category, country,
       fraud_score::DOUBLE AS fraud_score, producer_label,
       anomaly_score::DOUBLE AS anomaly_score, "timestamp"
FROM txn_store WHERE fraud_label = 'FRAUD'
ORDER BY processed_at DESC, transaction_id ASC LIMIT 10
"""

BATCH_LABEL_COUNTS_SQL = """
SELECT batch_id, count(*)::BIGINT AS total,
       count_if(fraud_label = 'FRAUD')::BIGINT AS fraud,
       count_if(fraud_label = 'SUSPICIOUS')::BIGINT AS suspicious,
       (count(*) - count_if(fraud_label = 'FRAUD') - count_if(fraud_label = 'SUSPICIOUS'))::BIGINT AS legit
FROM txn_store GROUP BY batch_id
"""

BATCH_METRICS_SQL = """
SELECT batch_id, max(processed_at) AS recorded_at, count(*)::BIGINT AS batch_size,
       avg((epoch_us(processed_at) / 1000000.0 - produced_at) * 1000.0) AS avg_latency_ms
FROM txn_store GROUP BY batch_id
"""

LATENCY_SERIES_SQL = """
SELECT recorded_at, batch_size, avg_latency_ms FROM batch_metrics_log
WHERE recorded_at >= (SELECT max(recorded_at) FROM batch_metrics_log) - INTERVAL 60 SECOND
  AND recorded_at <= (SELECT max(recorded_at) FROM batch_metrics_log)
ORDER BY recorded_at DESC, batch_size ASC, avg_latency_ms ASC NULLS FIRST LIMIT 20
"""

STREAM_HEALTH_SQL = f"""
SELECT coalesce(sum(batch_size), 0)::BIGINT AS recent_records_60s,
       coalesce(printf('%.2f', avg(avg_latency_ms))::DOUBLE, 0.0) AS avg_latency_ms,
       coalesce(sum(batch_size), 0)::DOUBLE / 60.0 AS throughput_per_s
FROM ({LATENCY_SERIES_SQL})
"""

CURRENT_MERCHANT_STATS_SQL = """
SELECT window_start, window_end, merchant, merchant_category, total_transactions, fraud_count,
       suspicious_count, fraud_rate, avg_amount, avg_fraud_score, updated_at, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, merchant, merchant_category
                                   ORDER BY updated_at DESC, batch_id DESC) AS rn
      FROM merchant_window_log) WHERE rn = 1
"""

MERCHANT_WINDOW_STATS_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       merchant, merchant_category,
       count(*)::BIGINT AS total_transactions,
       count_if(fraud_label = 'FRAUD')::BIGINT AS fraud_count,
       count_if(fraud_label = 'SUSPICIOUS')::BIGINT AS suspicious_count,
       {_ratio_sql("count_if(fraud_label = 'FRAUD')", "count(*)", 4)} AS fraud_rate,
       {_ratio_sql("sum((amount * 100)::HUGEINT)", "100 * count(amount)", 2)} AS avg_amount,
       {_ratio_sql("sum((fraud_score * 1000)::HUGEINT)", "1000 * count(fraud_score)", 3)} AS avg_fraud_score
FROM txn_store WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, merchant, merchant_category
"""

LABEL_AGREEMENT_SQL = """
SELECT fraud_label, producer_label, actual_class, count(*)::BIGINT AS rows
FROM txn_store GROUP BY ALL
"""

RULE_SCORER_METRICS_SQL = """
WITH c AS (
  SELECT count_if(is_fraud AND actual_class = 1)::BIGINT AS tp,
         count_if(is_fraud AND actual_class = 0)::BIGINT AS fp,
         count_if(NOT is_fraud AND actual_class = 1)::BIGINT AS fn,
         count_if(NOT is_fraud AND actual_class = 0)::BIGINT AS tn
  FROM txn_store WHERE actual_class IN (0, 1)
), m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT (tp + fp + fn + tn)::BIGINT AS rows, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

RULE_SCORER_AUC_SQL = """
WITH k AS (SELECT fraud_score AS s, actual_class AS y FROM txn_store WHERE actual_class IN (0, 1)),
p AS (SELECT count_if(y = 1)::BIGINT AS positives, count_if(y = 0)::BIGINT AS negatives FROM k),
pairs AS (
  SELECT sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0.0 END * a.n * b.n) AS num
  FROM (SELECT s, count(*) AS n FROM k WHERE y = 1 GROUP BY s) a,
       (SELECT s, count(*) AS n FROM k WHERE y = 0 GROUP BY s) b
)
SELECT positives, negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL ELSE num / (positives * negatives) END AS roc_auc
FROM p, pairs
"""

STAMP_LATENCY_SQL = """
SELECT transaction_id, batch_id, (epoch_us(processed_at) / 1000000.0 - produced_at) * 1000.0 AS processing_latency_ms
FROM txn_store
"""
