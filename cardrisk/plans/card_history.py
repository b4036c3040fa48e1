"""Per-card history jobs over the transaction archive: activity, recent
amounts, trailing velocity and fraud bursts.

All four work on the distinct archive rows with a card and a parseable event
time, and cut a hot card across several tasks (see
``cardrisk.operators.history``).  The SQL constants state the same results
in DuckDB with plain ``PARTITION BY card`` windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.numeric import total_amount, total_parts
from cardrisk.operators import history
from cardrisk.plans.scoring_jobs import EVENT_TIME_SQL
from cardrisk.sources.tables import read_table

RAPID_SECONDS = 30.0
VELOCITY_SECONDS = 600
VELOCITY_LIMIT = 5
BURST_GAP_SECONDS = 30.0
BURST_MIN_SIZE = 3


def card_activity(spark: SparkSession, folder: str) -> DataFrame:
    rows = history.card_rows(read_table(spark, folder, "txn_records"))
    out = history.with_history(rows, tail=1, rapid_seconds=RAPID_SECONDS)
    return out.select(
        "transaction_id", "card_number", "event_time", "sequence_index",
        "prior_txns", "seconds_since_last", "rapid",
    )


def recent_amounts(spark: SparkSession, folder: str) -> DataFrame:
    rows = history.card_rows(read_table(spark, folder, "txn_records"))
    out = history.with_history(rows, tail=5)
    return out.select("transaction_id", "card_number", "event_time", "sequence_index", "recent_amounts")


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    rows = history.card_rows(read_table(spark, folder, "txn_records"), trailing=VELOCITY_SECONDS)
    out = history.with_trailing_count(rows, VELOCITY_SECONDS, out="txns_10m")
    return out.select(
        "transaction_id", "card_number", "event_time", "txns_10m",
        (F.col("txns_10m") > VELOCITY_LIMIT).alias("velocity_flag"),
    )


def fraud_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of FRAUD rows per card with gaps of at most 30 s, three rows or more.

    The run key is the order key of the run's first row, so the final
    ``groupBy`` has partial aggregation and a long run never sits whole in
    one task before it is reduced.
    """
    rows = history.card_rows(read_table(spark, folder, "txn_records"))
    fraud = rows.where(F.col("producer_label") == "FRAUD")
    runs = history.with_history(fraud, tail=1, run_gap=BURST_GAP_SECONDS)
    return (
        runs.groupBy("card_number", "run_start")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count(F.lit(1)).alias("burst_size"),
            *total_parts(F.col("amount")),
        )
        .where(F.col("burst_size") >= BURST_MIN_SIZE)
        .select(
            "card_number", "first_event_time", "last_event_time", "burst_size",
            total_amount().alias("total_amount"),
        )
    )


CARD_ROWS_SQL = f"""
SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM (SELECT DISTINCT * FROM txn_records))
WHERE card_number IS NOT NULL AND event_time IS NOT NULL
"""

_HISTORY_WINDOW = (
    "PARTITION BY card_number ORDER BY event_time, sequence_index, transaction_id NULLS FIRST, amount NULLS FIRST, "
    "merchant_category NULLS FIRST, merchant NULLS FIRST, country NULLS FIRST"
)

CARD_ACTIVITY_SQL = f"""
SELECT transaction_id, card_number, event_time, sequence_index, prior_txns, gap AS seconds_since_last,
       coalesce(gap < 30, false) AS rapid
FROM (
  SELECT *, (row_number() OVER w - 1)::BIGINT AS prior_txns,
         (epoch_us(event_time) - epoch_us(lag(event_time) OVER w))::DOUBLE / 1000000.0 AS gap
  FROM ({CARD_ROWS_SQL}) WINDOW w AS ({_HISTORY_WINDOW})
)
"""

RECENT_AMOUNTS_SQL = f"""
SELECT transaction_id, card_number, event_time, sequence_index,
       list(amount) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent_amounts
FROM ({CARD_ROWS_SQL}) WINDOW w AS ({_HISTORY_WINDOW})
"""

CARD_VELOCITY_SQL = f"""
SELECT transaction_id, card_number, event_time, txns_10m, txns_10m > 5 AS velocity_flag
FROM (
  SELECT *, count(*) OVER (PARTITION BY card_number ORDER BY event_time
                           RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS txns_10m
  FROM ({CARD_ROWS_SQL})
)
"""

FRAUD_BURSTS_SQL = f"""
WITH f AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS starts
  FROM ({CARD_ROWS_SQL}) WHERE producer_label = 'FRAUD'
  WINDOW w AS (PARTITION BY card_number ORDER BY event_time)
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY card_number ORDER BY event_time
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM f
)
SELECT card_number, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*)::BIGINT AS burst_size,
       coalesce(round(sum(CASE WHEN isnan(amount) THEN NULL ELSE amount::DECIMAL(38,10) END), 2)::DOUBLE, 0.0)
         AS total_amount
FROM r GROUP BY card_number, run_no HAVING count(*) >= 3
"""
