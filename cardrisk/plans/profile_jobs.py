"""Card behaviour jobs: profiles, the spend baseline, anomaly scores and
profile-aware scoring, the second (velocity) rule set and running label shares.

The SQL constants state the results in DuckDB where SQL can: the spend
baseline's rounded recurrence is stated with a recursive CTE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.numeric import ratio_half_up
from cardrisk.functions.ordered import running_sums
from cardrisk.operators import baseline, history, scoring
from cardrisk.plans.card_history import CARD_ROWS_SQL, RAPID_SECONDS, VELOCITY_SECONDS
from cardrisk.plans.scoring_jobs import TIER_SQL, rules_from
from cardrisk.session import work_path
from cardrisk.sources.sinks import materialized, write_table
from cardrisk.sources.tables import read_table, table_exists

SHARE_EVERY = 25
CARD_GROUPS = 1 << 16
OUT_KEYS = ("transaction_id", "card_number", "event_time", "sequence_index")


def history_rows(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    """The card rows of the archive, with only what profiles and scores are made of, and the columns named in ``more``.

    They are written once: every later step reads these rows instead of dropping repeats from the whole archive again.
    """
    rows = history.card_rows(read_table(spark, folder, "txn_records"))
    return materialized(rows.select("card_number", *history.KEY_COLUMNS, "amount", "actual_class", *more), "history-rows")


def _inputs(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    rows = history_rows(spark, folder) if rows is None else rows
    return rows, materialized(baseline.card_start(rows, read_table(spark, folder, "card_profiles")), "card-starts")


def attach_profiles(spark: SparkSession, folder: str) -> DataFrame:
    rows, start = _inputs(spark, folder)
    return rows.join(start.drop("_first_key"), "card_number").select(
        *OUT_KEYS, "home_country", "start_avg_amount", "usual_categories", "from_profile"
    )


def spend_baseline(spark: SparkSession, folder: str) -> DataFrame:
    rows, start = _inputs(spark, folder)
    return baseline.with_spend_baseline(rows, start).select(*OUT_KEYS, "avg_before", "avg_after")


def scored_against_profiles(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> DataFrame:
    """Rows with their profile, spend baseline, activity and anomaly score; ``rows`` are the ``history_rows``, if already made."""
    rows, start = _inputs(spark, folder, rows)
    out = baseline.with_spend_baseline(rows, start, time="event_time", facts=("home_country", "usual_categories"))
    out = out.withColumn("rapid", F.coalesce(F.col("seconds_since_last") < F.lit(float(RAPID_SECONDS)), F.lit(False)))
    return scoring.card_anomaly(out, read_table(spark, folder, "risk_lists"))


def anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    out = scored_against_profiles(spark, folder)
    return out.select(*OUT_KEYS, F.col("card_anomaly_score").alias("anomaly_score"))


def score_with_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The live scorer fed the card's own anomaly score and home country."""
    out = scored_against_profiles(spark, folder)
    scored = scoring.score_transactions(out, rules_from(spark, folder), anomaly_col="card_anomaly_score")
    return scored.select(
        "transaction_id", "card_number", "event_time", F.col("card_anomaly_score").alias("anomaly_score"),
        "fraud_score", "fraud_label", "is_fraud",
    )


def profile_state(rows: DataFrame, start: DataFrame) -> DataFrame:
    """Each card's profile after its whole history (one row per card)."""
    return start.join(baseline.spend_ends(rows, start), "card_number", "left").select(
        "card_number", "home_country",
        F.coalesce("avg_after", "start_avg_amount").alias("avg_amount"),
        "usual_categories",
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
        F.col("event_time").alias("last_event_time"),
        F.coalesce("recent_amounts", F.array().cast("array<double>")).alias("recent_amounts"),
    )


def _maybe_fresh(rows: DataFrame, since: DataFrame) -> DataFrame:
    """The rows without most of those that are not later than their card's ``_since``.

    Cards fall into ``CARD_GROUPS`` groups, and a group's rows up to the earliest ``_since`` of its cards with new rows
    are passed over where they lie, so that old history is not moved to be compared card by card.
    """
    group = F.pmod(F.xxhash64("card_number"), F.lit(CARD_GROUPS)).alias("_group")
    latest = rows.groupBy("card_number").agg(F.max("event_time").alias("_latest")).join(since, "card_number", "left")
    moved = latest.where(F.col("_since").isNull() | (F.col("_latest") > F.col("_since")))
    bounds = moved.groupBy(group).agg(F.when(F.count("_since") == F.count("*"), F.min("_since")).alias("_bound"))
    near = rows.withColumn("_group", group).join(F.broadcast(bounds), "_group")  # a row per group at most
    return near.where(F.col("_bound").isNull() | (F.col("event_time") > F.col("_bound"))).select(*rows.columns)


def continue_profiles(rows: DataFrame, profiles: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored profile states brought up to date with each card's rows later than its ``last_event_time``.

    ``new_txns`` counts the rows added.  Cards not stored yet start from ``profiles`` or their
    first row, so the result equals ``profile_state`` over all rows when none came late.
    """
    since = stored.select("card_number", F.col("last_event_time").alias("_since"))
    fresh = _maybe_fresh(rows, since).join(since, "card_number", "left").where(F.col("_since").isNull() | (F.col("event_time") > F.col("_since"))).drop("_since")
    fresh = materialized(fresh, "fresh-rows")  # few of all rows, and read twice
    known = ("card_number", "home_country", "avg_amount", "usual_categories")
    unstored = profiles.join(stored.select("card_number"), "card_number", "left_anti")
    start = baseline.card_start(fresh, stored.select(*known).unionByName(unstored.select(*known).withColumn("avg_amount", F.col("avg_amount").cast("double"))))
    moved = profile_state(fresh, materialized(start, "card-starts"))
    before = stored.select("card_number", F.col("txn_count").alias("_count"), F.col("last_event_time").alias("_last"), F.col("recent_amounts").alias("_recent"))
    recent = F.concat(F.coalesce("_recent", F.array().cast("array<double>")), "recent_amounts")
    return moved.join(before, "card_number", "left").select(
        *known,
        (F.col("txn_count") + F.coalesce("_count", F.lit(0))).alias("txn_count"),
        F.coalesce("last_event_time", "_last").alias("last_event_time"),
        F.slice(recent, F.greatest(F.size(recent) - 4, F.lit(1)), 5).alias("recent_amounts"),
        F.col("txn_count").alias("new_txns"),
    )


def differing_profiles(one: DataFrame, other: DataFrame) -> DataFrame:
    """The cards whose states differ between two profile tables, or that only one of them holds."""
    columns = ["card_number", "home_country", "avg_amount", "usual_categories", "txn_count", "last_event_time", "recent_amounts"]
    state = F.struct(*columns)
    a, b = one.select("card_number", state.alias("one")), other.select("card_number", state.alias("other"))
    return a.join(b, "card_number", "full_outer").where(~F.col("one").eqNullSafe(F.col("other")))


def card_profile_state(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Each card's profile, kept at ``target`` (by default a new table); a later run continues from the states stored there."""
    path = target or work_path(spark, "card-profiles")
    profiles = read_table(spark, folder, "card_profiles")
    if table_exists(spark, path):
        rows = history_rows(spark, folder)
        state = continue_profiles(rows, profiles, spark.read.parquet(path)).drop("new_txns")
    else:
        state = profile_state(*_inputs(spark, folder))
    write_table(materialized(state, "profile-states"), path)  # the plan may read the table that it replaces
    return spark.read.parquet(path)


def velocity_weighted_score(spark: SparkSession, folder: str) -> DataFrame:
    rows = history.card_rows(read_table(spark, folder, "txn_records"), trailing=VELOCITY_SECONDS)
    vel = history.with_trailing_count(rows, VELOCITY_SECONDS, out="txns_10m").withColumn(
        "velocity_flag", F.col("txns_10m") > 5
    )
    return scoring.velocity_weighted_score(vel, read_table(spark, folder, "risk_lists")).select(
        "transaction_id", "card_number", "event_time", "velocity_score", "velocity_label"
    )


def running_label_shares(spark: SparkSession, folder: str, every: int = SHARE_EVERY) -> DataFrame:
    """Running label counts in sending order, reported at every ``every``-th row and the last."""
    rows = read_table(spark, folder, "txn_records").dropDuplicates().where(F.col("produced_at").isNotNull())
    label = F.col("producer_label")
    order = [F.col("produced_at"), F.col("sequence_index"), F.col("transaction_id").asc_nulls_first(),
             F.xxhash64(*[F.col(c) for c in rows.columns])]
    sums = running_sums(
        rows,
        order,
        {
            "rows_seen": F.lit(1),
            "fraud_count": (label == "FRAUD").cast("int"),
            "suspicious_count": (label == "SUSPICIOUS").cast("int"),
            "legit_count": (label == "LEGIT").cast("int"),
        },
    )
    total = rows.count()
    picked = sums.where((F.col("rows_seen") % every == 0) | (F.col("rows_seen") == total))
    pct = {n: ratio_half_up(F.coalesce(F.col(f"{n}_count"), F.lit(0)) * 100, F.col("rows_seen"), 1)
           for n in ("fraud", "suspicious", "legit")}
    return picked.select(
        F.col("rows_seen").cast("bigint").alias("rows_seen"),
        *[F.coalesce(F.col(f"{n}_count"), F.lit(0)).cast("bigint").alias(f"{n}_count") for n in ("fraud", "suspicious", "legit")],
        pct["fraud"].alias("fraud_pct"), pct["suspicious"].alias("suspicious_pct"), pct["legit"].alias("legit_pct"),
    )


# --- DuckDB statements of the same results -------------------------------------------------------

_HIST = (
    "ORDER BY event_time, sequence_index, transaction_id NULLS FIRST, amount NULLS FIRST, "
    "merchant_category NULLS FIRST, merchant NULLS FIRST, country NULLS FIRST"
)

CARD_START_SQL = f"""
SELECT coalesce(f.card_number, p.card_number) AS card_number,
  CASE WHEN p.card_number IS NOT NULL THEN p.home_country ELSE f.country END AS home_country,
  CASE WHEN p.card_number IS NOT NULL THEN p.avg_amount
       WHEN f.amount IS NULL OR isnan(f.amount) THEN NULL ELSE least(f.amount, 5000.0) END AS start_avg_amount,
  CASE WHEN p.card_number IS NOT NULL THEN p.usual_categories
       WHEN f.merchant_category IS NULL THEN []::VARCHAR[] ELSE [f.merchant_category] END AS usual_categories,
  p.card_number IS NOT NULL AS from_profile
FROM (SELECT * FROM ({CARD_ROWS_SQL}) QUALIFY row_number() OVER (PARTITION BY card_number {_HIST}) = 1) f
FULL OUTER JOIN card_profiles p ON f.card_number = p.card_number
"""

ATTACH_PROFILES_SQL = f"""
SELECT r.transaction_id, r.card_number, r.event_time, r.sequence_index, s.home_country, s.start_avg_amount,
       s.usual_categories, s.from_profile
FROM ({CARD_ROWS_SQL}) r JOIN ({CARD_START_SQL}) s USING (card_number)
"""

_NUMBERED_SQL = f"""
SELECT r.*, row_number() OVER (PARTITION BY r.card_number {_HIST}) AS n, s.start_avg_amount AS start_avg,
       s.home_country AS home, s.usual_categories AS usual,
       (epoch_us(r.event_time) - epoch_us(lag(r.event_time) OVER (PARTITION BY r.card_number {_HIST})))::DOUBLE
         / 1000000.0 < 30 AS rapid
FROM ({CARD_ROWS_SQL}) r JOIN ({CARD_START_SQL}) s USING (card_number)
"""

SPEND_BASELINE_SQL = f"""
WITH RECURSIVE t AS (SELECT * FROM ({_NUMBERED_SQL})),
walk(card_number, n, avg_before, avg_after) AS (
  SELECT card_number, n, coalesce(start_avg, 0.0),
         CASE WHEN amount IS NULL OR isnan(amount) THEN coalesce(start_avg, 0.0)
              ELSE round_even(least(0.8 * coalesce(start_avg, 0.0) + 0.2 * least(amount, 5000.0), 5000.0), 2) END
  FROM t WHERE n = 1
  UNION ALL
  SELECT t.card_number, t.n, w.avg_after,
         CASE WHEN t.amount IS NULL OR isnan(t.amount) THEN w.avg_after
              ELSE round_even(least(0.8 * w.avg_after + 0.2 * least(t.amount, 5000.0), 5000.0), 2) END
  FROM walk w JOIN t ON t.card_number = w.card_number AND t.n = w.n + 1
)
SELECT t.transaction_id, t.card_number, t.event_time, t.sequence_index, w.avg_before, w.avg_after
FROM t JOIN walk w USING (card_number, n)
"""

VELOCITY_WEIGHTED_SCORE_SQL = f"""
SELECT transaction_id, card_number, event_time, s AS velocity_score,
       CASE WHEN s >= 0.7 THEN 'FRAUD' WHEN s >= 0.4 THEN 'SUSPICIOUS' ELSE 'LEGIT' END AS velocity_label
FROM (
  SELECT *, 0.0::DOUBLE + CASE WHEN amount > 5000 AND NOT isnan(amount) THEN 0.4 ELSE 0.0 END
            + CASE WHEN n10 > 5 THEN 0.4 ELSE 0.0 END
            + CASE WHEN merchant_category IN {TIER_SQL['hk']} OR merchant_category = 'Electronics' THEN 0.2 ELSE 0.0 END AS s
  FROM (SELECT *, count(*) OVER (PARTITION BY card_number ORDER BY event_time
                                 RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS n10
        FROM ({CARD_ROWS_SQL}))
)
"""

RUNNING_LABEL_SHARES_SQL = """
WITH r AS (
  SELECT row_number() OVER w AS rows_seen,
         count(*) FILTER (WHERE producer_label = 'FRAUD') OVER w AS fraud_count,
         count(*) FILTER (WHERE producer_label = 'SUSPICIOUS') OVER w AS suspicious_count,
         count(*) FILTER (WHERE producer_label = 'LEGIT') OVER w AS legit_count,
         count(*) OVER () AS total
  FROM (SELECT DISTINCT * FROM txn_records) WHERE produced_at IS NOT NULL
  WINDOW w AS (ORDER BY produced_at, sequence_index, transaction_id NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT rows_seen::BIGINT AS rows_seen, fraud_count::BIGINT AS fraud_count, suspicious_count::BIGINT AS suspicious_count,
       legit_count::BIGINT AS legit_count,
       round(100.0 * fraud_count::DECIMAL(38, 0) / rows_seen, 1)::DOUBLE AS fraud_pct,
       round(100.0 * suspicious_count::DECIMAL(38, 0) / rows_seen, 1)::DOUBLE AS suspicious_pct,
       round(100.0 * legit_count::DECIMAL(38, 0) / rows_seen, 1)::DOUBLE AS legit_pct
FROM r WHERE rows_seen % 25 = 0 OR rows_seen = total
"""

ANOMALY_SCORES_SQL = SPEND_BASELINE_SQL.replace(
    "SELECT t.transaction_id, t.card_number, t.event_time, t.sequence_index, w.avg_before, w.avg_after",
    f"""SELECT t.transaction_id, t.card_number, t.event_time, t.sequence_index,
  least(round(
    0.0::DOUBLE
    + CASE WHEN w.avg_before > 0 AND amount IS NOT NULL AND NOT isnan(amount) THEN
        CASE WHEN amount / w.avg_before > 10 THEN 0.45 WHEN amount / w.avg_before > 5 THEN 0.30
             WHEN amount / w.avg_before > 3 THEN 0.15 ELSE 0.0 END ELSE 0.0 END::DOUBLE
    + CASE WHEN country IS NOT DISTINCT FROM home THEN 0.0
           WHEN country IN {TIER_SQL['hc']} THEN 0.35 WHEN country IN {TIER_SQL['mc']} THEN 0.15 ELSE 0.05 END::DOUBLE
    + CASE WHEN coalesce(rapid, false) THEN 0.20 ELSE 0.0 END::DOUBLE
    + CASE WHEN coalesce(list_contains(coalesce(usual, []::VARCHAR[]), merchant_category), false) THEN 0.0
           WHEN merchant_category IN {TIER_SQL['hk']} THEN 0.25 WHEN merchant_category IN {TIER_SQL['mk']} THEN 0.05
           ELSE 0.0 END::DOUBLE, 3), 1.0) AS anomaly_score""",
)
