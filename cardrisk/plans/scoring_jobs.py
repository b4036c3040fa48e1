"""Scoring, validation and loading jobs over the transaction archive.

The SQL constants state the same results in DuckDB over views named after the
tables; tiers come from ``risk_lists`` on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.timeparse import time_of_run
from cardrisk.operators import reports, scoring, validation
from cardrisk.rules import RuleSet, with_tiers
from cardrisk.session import work_path
from cardrisk.sources.sinks import write_quarantine, write_table
from cardrisk.sources.tables import read_table, table_exists

RECORD_COLUMNS = (
    "transaction_id", "amount", "merchant", "merchant_category", "card_number", "country",
    "home_country", "timestamp", "produced_at", "v1", "v2", "v3", "actual_class",
    "anomaly_score", "producer_label", "sequence_index",
)

STORE_COLUMNS = (
    "transaction_id", "amount", "merchant", "merchant_category", "card_number", "country",
    "fraud_score", "fraud_label", "is_fraud", "anomaly_score", "producer_label", "actual_class",
    "timestamp", "processed_at", "produced_at", "batch_id",
)


def rules_from(spark: SparkSession, folder: str) -> RuleSet:
    return RuleSet(read_table(spark, folder, "risk_lists"))


def score_transactions(spark: SparkSession, folder: str) -> DataFrame:
    rules = rules_from(spark, folder)
    scored = scoring.score_transactions(read_table(spark, folder, "txn_records"), rules)
    return scored.select("transaction_id", "card_number", "sequence_index", "fraud_score", "fraud_label", "is_fraud")


def tag_risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    tagged = with_tiers(read_table(spark, folder, "txn_records"), read_table(spark, folder, "risk_lists"))
    return tagged.select("transaction_id", "sequence_index", "country", "merchant_category", "country_tier", "category_tier")


def fraud_propensity(spark: SparkSession, folder: str) -> DataFrame:
    out = scoring.fraud_propensity(read_table(spark, folder, "txn_records"), read_table(spark, folder, "risk_lists"))
    return out.select("transaction_id", "sequence_index", "fraud_probability")


def suspicious_propensity(spark: SparkSession, folder: str) -> DataFrame:
    out = scoring.suspicious_propensity(read_table(spark, folder, "txn_records"), read_table(spark, folder, "risk_lists"))
    return out.select("transaction_id", "sequence_index", "suspicious_probability")


def conform_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows with reasons; rejected rows are also written to a quarantine table."""
    conformed = validation.conform_transactions(read_table(spark, folder, "txn_records"))
    write_quarantine(conformed.where(F.col("reason").isNotNull()), work_path(spark, "quarantine-records"))
    return conformed


def drop_seen_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return validation.drop_seen_transactions(
        read_table(spark, folder, "txn_records"), read_table(spark, folder, "txn_store")
    )


def scored_new_rows(
    records: DataFrame, store: DataFrame, rules: RuleSet, processed_at: Column, batch_id: int
) -> DataFrame:
    """Accepted, unseen records as store rows, scored and stamped with the load."""
    accepted = validation.with_conformed(records).where(F.col("reason").isNull())
    fresh = validation.drop_seen_transactions(accepted, store)
    scored = scoring.score_transactions(fresh, rules)
    return scored.select(
        "transaction_id",
        F.col("amount_dec").alias("amount"),
        "merchant",
        "merchant_category",
        "card_number",
        "country",
        F.col("fraud_score").cast("decimal(5,3)").alias("fraud_score"),
        "fraud_label",
        "is_fraud",
        F.col("anomaly_dec").alias("anomaly_score"),
        "producer_label",
        F.col("actual_class").cast("int").alias("actual_class"),
        F.col("event_time").alias("timestamp"),
        processed_at.alias("processed_at"),
        F.col("produced_at").cast("double").alias("produced_at"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


def backfill(records: DataFrame, store: DataFrame, rules: RuleSet, target: str, quarantine_path: str) -> DataFrame:
    """Merge the archive into the store kept at ``target``; returns the whole store after the merge.

    The first run fills ``target`` from ``store``.  The new rows of each run become a partition of
    their own, written as a unit, so a rerun after a failure finds no partial copy, and a rerun after
    success finds nothing new.  Existing rows are untouched.
    """
    spark = records.sparkSession
    rejected = validation.conform_transactions(records).where(F.col("reason").isNotNull())
    write_quarantine(rejected, quarantine_path)
    if not table_exists(spark, target):
        write_table(store.select(*STORE_COLUMNS, F.lit(0).alias("load")), target, ["load"])
    schema = store.select(*STORE_COLUMNS).schema
    held = spark.read.schema(schema).parquet(target)
    batch_id = (held.agg(F.max("batch_id")).first()[0] or 0) + 1
    new_rows = scored_new_rows(records, held, rules, time_of_run(), batch_id)
    write_table(new_rows.withColumn("load", F.lit(batch_id)), target, ["load"], replace="partitions")
    return spark.read.schema(schema).parquet(target).select(*STORE_COLUMNS)


def backfill_store(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the archive into the store at ``target`` (by default a new one)."""
    return backfill(
        read_table(spark, folder, "txn_records"), read_table(spark, folder, "txn_store"), rules_from(spark, folder),
        target or work_path(spark, "store"), work_path(spark, "quarantine-records"),
    )


def accepted_scored_records(records: DataFrame, rules: RuleSet) -> DataFrame:
    """Accepted archive rows, identical rows once, scored by the live scorer."""
    unique = records.dropDuplicates()
    accepted = validation.with_conformed(unique).where(F.col("reason").isNull())
    return scoring.score_transactions(accepted, rules)


def top_merchants_scored(spark: SparkSession, folder: str) -> DataFrame:
    rows = accepted_scored_records(read_table(spark, folder, "txn_records"), rules_from(spark, folder))
    return reports.top_merchants(rows.withColumn("amount", F.col("amount_dec")))


def rebuild_windows(records: DataFrame, rules: RuleSet) -> DataFrame:
    rows = accepted_scored_records(records, rules).withColumn("amount", F.col("amount_dec"))
    return reports.merchant_window_stats(rows, time_col="event_time")


def rebuild_merchant_windows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild all windows from the archive, in place of those that ``target`` held (by default a new table)."""
    windows = rebuild_windows(read_table(spark, folder, "txn_records"), rules_from(spark, folder))
    path = target or work_path(spark, "merchant-windows")
    write_table(windows.withColumn("day", F.to_date("window_start")), path, ["day"])
    return spark.read.parquet(path).select(*windows.columns)


TIER_SQL = {
    "hc": "(SELECT name FROM risk_lists WHERE kind = 'country' AND tier = 'high')",
    "mc": "(SELECT name FROM risk_lists WHERE kind = 'country' AND tier = 'medium')",
    "hk": "(SELECT name FROM risk_lists WHERE kind = 'category' AND tier = 'high')",
    "mk": "(SELECT name FROM risk_lists WHERE kind = 'category' AND tier = 'medium')",
}

# The live scorer's unrounded sum in DuckDB, over columns amt, anom (NaN already null).
RAW_SCORE_SQL = f"""
least(0.0::DOUBLE
  + CASE WHEN amt > 8000 THEN 0.40::DOUBLE WHEN amt > 5000 THEN 0.25::DOUBLE
         WHEN amt > 2000 THEN 0.10::DOUBLE WHEN amt > 1000 THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END
  + CASE WHEN country IN {TIER_SQL['hc']} THEN 0.30::DOUBLE WHEN country IN {TIER_SQL['mc']} THEN 0.10::DOUBLE ELSE 0.0::DOUBLE END
  + CASE WHEN merchant_category IN {TIER_SQL['hk']} THEN 0.20::DOUBLE
         WHEN merchant_category IN {TIER_SQL['mk']} THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END
  + coalesce(anom * 0.25::DOUBLE, 0.0::DOUBLE)
  + CASE WHEN country IN {TIER_SQL['hc']} AND length(home_country) > 0 AND country <> home_country
         THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END, 1.0::DOUBLE)
"""

CLEAN_RECORDS_SQL = """
SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
          CASE WHEN isnan(anomaly_score) THEN NULL ELSE anomaly_score END AS anom
FROM txn_records
"""

SCORED_RECORDS_SQL = f"""
SELECT *, CASE WHEN fraud_score >= 0.65 THEN 'FRAUD' WHEN fraud_score >= 0.35 THEN 'SUSPICIOUS' ELSE 'LEGIT' END AS fraud_label
FROM (SELECT *, printf('%.3f', {RAW_SCORE_SQL})::DOUBLE AS fraud_score FROM ({CLEAN_RECORDS_SQL}))
"""

SCORE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, card_number, sequence_index, fraud_score, fraud_label, fraud_label = 'FRAUD' AS is_fraud
FROM ({SCORED_RECORDS_SQL})
"""

TAG_RISK_TIERS_SQL = f"""
SELECT transaction_id, sequence_index, country, merchant_category,
  CASE WHEN country IN {TIER_SQL['hc']} THEN 'high' WHEN country IN {TIER_SQL['mc']} THEN 'medium' ELSE 'low' END AS country_tier,
  CASE WHEN merchant_category IN {TIER_SQL['hk']} THEN 'high' WHEN merchant_category IN {TIER_SQL['mk']} THEN 'medium' ELSE 'low' END AS category_tier
FROM txn_records
"""

FRAUD_PROPENSITY_SQL = f"""
SELECT transaction_id, sequence_index, least(0.03::DOUBLE
  + CASE WHEN amt > 8000 THEN 0.15::DOUBLE WHEN amt > 5000 THEN 0.08::DOUBLE WHEN amt > 2000 THEN 0.03::DOUBLE ELSE 0.0::DOUBLE END
  + CASE WHEN country IN {TIER_SQL['hc']} THEN 0.12::DOUBLE WHEN country IN {TIER_SQL['mc']} THEN 0.04::DOUBLE ELSE 0.0::DOUBLE END
  + CASE WHEN merchant_category IN {TIER_SQL['hk']} THEN 0.10::DOUBLE WHEN merchant_category IN {TIER_SQL['mk']} THEN 0.02::DOUBLE ELSE 0.0::DOUBLE END
  + coalesce(anom * 0.20::DOUBLE, 0.0::DOUBLE) + 0.0::DOUBLE, 0.95::DOUBLE) AS fraud_probability
FROM ({CLEAN_RECORDS_SQL})
"""

SUSPICIOUS_PROPENSITY_SQL = f"""
SELECT transaction_id, sequence_index, least(0.08::DOUBLE
  + CASE WHEN amt > 3000 THEN 0.10::DOUBLE WHEN amt > 1500 THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END
  + CASE WHEN country IN {TIER_SQL['mc']} THEN 0.08::DOUBLE WHEN country IN {TIER_SQL['hc']} THEN 0.05::DOUBLE ELSE 0.0::DOUBLE END
  + CASE WHEN merchant_category IN ('Jewelry', 'Gift Cards') THEN 0.06::DOUBLE ELSE 0.0::DOUBLE END
  + coalesce(anom * 0.15::DOUBLE, 0.0::DOUBLE), 0.70::DOUBLE) AS suspicious_probability
FROM ({CLEAN_RECORDS_SQL})
"""

# Event time: strict shape, then a real instant.
EVENT_TIME_SQL = """CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
  THEN try_strptime(replace("timestamp", 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END"""

CONFORMED_RECORDS_SQL = f"""
SELECT *,
  CASE WHEN transaction_id IS NULL OR transaction_id = '' THEN 'missing_id'
       WHEN isnan(amount) OR isinf(amount) OR abs(round(amount, 2)) >= 100000000 THEN 'bad_amount'
       WHEN length(transaction_id) > 50 OR length(merchant) > 100 OR length(merchant_category) > 50
         OR length(card_number) > 20 OR length(country) > 50 OR length(producer_label) > 20 THEN 'too_long'
  END AS reason,
  CASE WHEN isnan(amount) OR isinf(amount) OR abs(round(amount, 2)) >= 100000000 THEN NULL
       ELSE round(amount, 2)::DECIMAL(10,2) END AS amount_dec,
  CASE WHEN isnan(anomaly_score) OR abs(anomaly_score) >= 100 THEN NULL ELSE round(anomaly_score, 3)::DECIMAL(5,3) END AS anomaly_dec,
  {EVENT_TIME_SQL} AS event_time
FROM txn_records
"""

CONFORM_TRANSACTIONS_SQL = f"""
SELECT transaction_id, amount_dec AS amount, merchant, merchant_category, card_number, country,
       anomaly_dec AS anomaly_score, producer_label, actual_class, event_time, reason
FROM ({CONFORMED_RECORDS_SQL})
"""

DROP_SEEN_TRANSACTIONS_SQL = """
SELECT transaction_id, amount, merchant, merchant_category, card_number, country, home_country, "timestamp",
       produced_at, v1, v2, v3, actual_class, anomaly_score, producer_label, sequence_index
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                   ORDER BY produced_at ASC NULLS LAST, sequence_index ASC) AS rn
      FROM txn_records WHERE transaction_id IS NOT NULL
        AND transaction_id NOT IN (SELECT transaction_id FROM txn_store))
WHERE rn = 1
"""

_ACCEPTED_SCORED_SQL = f"""
SELECT *, CASE WHEN fraud_score >= 0.65 THEN 'FRAUD' WHEN fraud_score >= 0.35 THEN 'SUSPICIOUS' ELSE 'LEGIT' END AS fraud_label
FROM (SELECT *, printf('%.3f', {RAW_SCORE_SQL})::DOUBLE AS fraud_score
      FROM (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
                      CASE WHEN isnan(anomaly_score) THEN NULL ELSE anomaly_score END AS anom
            FROM ({CONFORMED_RECORDS_SQL.replace('FROM txn_records', 'FROM (SELECT DISTINCT * FROM txn_records)')})
            WHERE reason IS NULL))
"""


def _ratio(n: str, d: str, k: int) -> str:
    scale = 10**k
    return (
        f"(CASE WHEN ({d}) = 0 THEN NULL ELSE sign({n}) * ((2 * abs(({n})::HUGEINT) * {scale} + ({d})) "
        f"// (2 * ({d})::HUGEINT)) / {float(scale)} END)::DOUBLE"
    )


TOP_MERCHANTS_SCORED_SQL = f"""
SELECT merchant, merchant_category, count(*)::BIGINT AS total,
       count_if(fraud_label = 'FRAUD')::BIGINT AS fraud_count,
       count_if(fraud_label = 'SUSPICIOUS')::BIGINT AS suspicious_count,
       {_ratio("100 * count_if(fraud_label = 'FRAUD')", "count(*)", 2)} AS fraud_pct,
       {_ratio("sum((amount_dec * 100)::HUGEINT)", "100 * count(amount_dec)", 2)} AS avg_amount,
       {_ratio("sum(round(fraud_score * 1000)::HUGEINT)", "1000 * count(fraud_score)", 3)} AS avg_score
FROM ({_ACCEPTED_SCORED_SQL})
GROUP BY merchant, merchant_category
ORDER BY fraud_count DESC, fraud_pct DESC, merchant ASC NULLS FIRST, merchant_category ASC NULLS FIRST
LIMIT 10
"""

REBUILD_MERCHANT_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end,
       merchant, merchant_category,
       count(*)::BIGINT AS total_transactions,
       count_if(fraud_label = 'FRAUD')::BIGINT AS fraud_count,
       count_if(fraud_label = 'SUSPICIOUS')::BIGINT AS suspicious_count,
       {_ratio("count_if(fraud_label = 'FRAUD')", "count(*)", 4)} AS fraud_rate,
       {_ratio("sum((amount_dec * 100)::HUGEINT)", "100 * count(amount_dec)", 2)} AS avg_amount,
       {_ratio("sum(round(fraud_score * 1000)::HUGEINT)", "1000 * count(fraud_score)", 3)} AS avg_fraud_score
FROM ({_ACCEPTED_SCORED_SQL}) WHERE event_time IS NOT NULL
GROUP BY 1, 2, merchant, merchant_category
"""
