"""Jobs for people who investigate fraud and tune the scorers.

Where cards were probably stolen, how fast bursts were noticed, which scorer and which cut would have
done best.  The SQL constants state the same results in DuckDB.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions.numeric import ratio_half_up
from cardrisk.functions.ordered import running_sums
from cardrisk.functions.timeparse import parse_event_time
from cardrisk.operators import history, messages, scoring
from cardrisk.operators.drift import field_distances
from cardrisk.operators.exposure import card_exposure
from cardrisk.operators.reports import confusion_metrics, roc_auc
from cardrisk.plans.card_history import BURST_GAP_SECONDS, BURST_MIN_SIZE, CARD_ROWS_SQL, VELOCITY_LIMIT, VELOCITY_SECONDS
from cardrisk.plans.message_jobs import DECODE_MESSAGES_SQL
from cardrisk.plans.profile_jobs import history_rows, scored_against_profiles
from cardrisk.plans.scoring_jobs import rules_from
from cardrisk.sources.sinks import materialized
from cardrisk.sources.tables import read_table


def visits_before_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """One row per card and merchant it visited before its first fraud, with that ``first_fraud``.

    Rows are reduced to one per card and merchant before anything is joined, so neither a
    merchant that all cards use nor a card with very many rows is heavy.
    """
    records = read_table(spark, folder, "txn_records").select("card_number", "merchant", "actual_class", parse_event_time(F.col("timestamp")).alias("t"))
    pairs = records.where("card_number is not null and t is not null").groupBy("card_number", "merchant").agg(
        F.min("t").alias("first_visit"), F.min(F.when(F.col("actual_class") == 1, F.col("t"))).alias("fraud"))
    pairs = materialized(pairs, "card-merchants")
    frauds = pairs.groupBy("card_number").agg(F.min("fraud").alias("first_fraud"))
    return pairs.where("merchant is not null").join(frauds, "card_number").where("first_fraud is null or first_visit < first_fraud")


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Merchants by how many of their visitors were defrauded later."""
    counts = visits_before_fraud(spark, folder).groupBy("merchant").agg(F.count("*").alias("cards"), F.count("first_fraud").alias("defrauded_cards"))
    return counts.withColumn("defrauded_pct", ratio_half_up(F.col("defrauded_cards") * 100, F.col("cards"), 2))


def cards_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Cards by how closely the merchants they share with defrauded cards tie them to these, so that exposed cards can be replaced in time."""
    visits = visits_before_fraud(spark, folder).select("card_number", "merchant", F.col("first_fraud").isNotNull().alias("defrauded"))
    return card_exposure(visits)


DRIFT_NUMBERS = ("amount", "v1", "v2", "v3", "anomaly_score")
DRIFT_TEXTS = ("merchant", "merchant_category", "country", "home_country", "producer_label")


def input_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each field of the live messages has moved from the archive, to know when rules and models need renewing."""
    status = messages.with_decode_status(read_table(spark, folder, "txn_messages").select("key", "value").dropDuplicates())
    live = status.where("reason is null").select("fields.*")
    found = field_distances(read_table(spark, folder, "txn_records").dropDuplicates(), live, DRIFT_NUMBERS, DRIFT_TEXTS)
    return found.select("field", F.col("old_values").alias("archive_values"), F.col("old_missing").alias("archive_missing"),
                        F.col("new_values").alias("live_values"), F.col("new_missing").alias("live_missing"), "distance")


def burst_response(spark: SparkSession, folder: str) -> DataFrame:
    """For each fraud burst in the store, when the scorer first flagged it and what was spent until then."""
    fraud = read_table(spark, folder, "txn_store").where("producer_label = 'FRAUD' and card_number is not null and timestamp is not null")
    rows = fraud.withColumns({
        "event_time": F.col("timestamp"), "sequence_index": F.lit(0), "_amt_key": F.col("amount").cast("double"), history.TIE: F.xxhash64("transaction_id")})
    runs = history.with_history(rows, tail=1, run_gap=BURST_GAP_SECONDS)
    key = ["card_number", "run_start"]
    amount = F.coalesce("amount", F.lit(0)).cast("decimal(10,2)")
    bursts = runs.groupBy(*key).agg(
        F.min("timestamp").alias("first_event_time"), F.max("timestamp").alias("last_event_time"), F.count("*").alias("burst_size"),
        F.count_if("is_fraud").alias("flagged"), F.sum(amount).cast("decimal(20,2)").alias("total_amount"),
        F.min(F.when(F.col("is_fraud"), F.col("processed_at"))).alias("alerted_at"),
    ).where(F.col("burst_size") >= BURST_MIN_SIZE)
    lost = runs.join(bursts.select(*key, "alerted_at"), key).where("alerted_at is null or timestamp <= alerted_at").groupBy(*key).agg(F.sum(amount).alias("lost"))
    seconds = (F.unix_micros("alerted_at") - F.unix_micros("first_event_time")) / F.lit(1e6)
    return bursts.join(lost, key, "left").select(
        "card_number", "first_event_time", "last_event_time", "burst_size", "flagged", "total_amount", "alerted_at", seconds.alias("seconds_to_alert"),
        F.coalesce("lost", F.lit(0)).cast("decimal(20,2)").alias("lost_amount"),
    )


def choose_fraud_cut(spark: SparkSession, folder: str) -> DataFrame:
    """What every score would have caught, missed and wrongly stopped as the FRAUD cut, and which one is best."""
    money = lambda of: F.sum(F.when(F.col("actual_class") == of, F.coalesce("amount", F.lit(0))).otherwise(0)).cast("decimal(20,2)")
    per_score = read_table(spark, folder, "txn_store").where("actual_class in (0, 1)").groupBy(F.col("fraud_score").alias("cut")).agg(
        F.count_if(F.col("actual_class") == 1).alias("ones"), F.count_if(F.col("actual_class") == 0).alias("zeros"), money(1).alias("fraud"), money(0).alias("legit"))
    names = ("ones", "zeros", "fraud", "legit")
    sums = running_sums(per_score, [F.col("cut")], {f"{n}_upto": F.col(n) for n in names})  # at most a thousand scores
    total = per_score.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first()
    below = lambda n: F.col(f"{n}_upto") - F.col(n)
    found = sums.select(
        "cut", (F.lit(total["ones"]) - below("ones")).alias("tp"), (F.lit(total["zeros"]) - below("zeros")).alias("fp"), below("ones").alias("fn"), below("zeros").alias("tn"),
        below("fraud").cast("decimal(20,2)").alias("missed_amount"), (F.lit(total["legit"]) - below("legit")).cast("decimal(20,2)").alias("stopped_amount"))
    part = lambda of, whole: F.coalesce(F.try_divide(of.cast("double"), whole.cast("double")), F.lit(0.0))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    found = found.withColumns({"precision": part(tp, tp + fp), "recall": part(tp, tp + fn), "f1": part(2 * tp, 2 * tp + fp + fn)})
    best = found.agg(F.max(F.struct("f1", "cut")).alias("best")).first()["best"]
    return found.select("cut", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "missed_amount", "stopped_amount", (F.col("cut") == F.lit(best and best["cut"])).alias("best"))


def backtest_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """The three rule scorers on the same archived rows, against what turned out to be fraud."""
    risk_lists, rules = read_table(spark, folder, "risk_lists"), rules_from(spark, folder)
    known, said = "actual_class in (0, 1)", ("home_country", "anomaly_score")
    rows = history_rows(spark, folder, *said)
    # The profile replaces the sender's home country; the live scorer judges what the sender said.
    judged_by = ("amount", "country", "home_country", "merchant_category", "actual_class")
    profiled = scored_against_profiles(spark, folder, rows.drop(*said)).where(known)
    profiled = materialized(profiled.select(*judged_by, "card_anomaly_score"), "backtest-rows")
    sent = rows.where(known).select("card_number", "event_time", *judged_by, "anomaly_score")
    counted = history.with_trailing_count(sent, VELOCITY_SECONDS).withColumn("velocity_flag", F.col("txns_in_window") > VELOCITY_LIMIT)
    counted = materialized(counted.select(*judged_by, "anomaly_score", "velocity_flag"), "backtest-sent")

    def tally(scored: DataFrame, *by: str) -> DataFrame:
        """Rows per score, label and class: scores have few values, so the metrics have little to read."""
        return materialized(scored.groupBy("actual_class", *by).agg(F.count("*").alias("rows")), "backtest-scores")

    by_sent = tally(scoring.velocity_weighted_score(scoring.score_transactions(counted, rules), risk_lists), "fraud_score", "fraud_label", "velocity_score", "velocity_label")
    by_profile = tally(scoring.score_transactions(profiled, rules, anomaly_col="card_anomaly_score"), "fraud_score", "fraud_label")
    results = []
    for name, scored, kind in (("live_rules", by_sent, "fraud"), ("profile_rules", by_profile, "fraud"), ("velocity_rules", by_sent, "velocity")):
        counts = confusion_metrics(scored, F.col(f"{kind}_label") == scoring.LABEL_FRAUD, F.col("actual_class"), F.col("rows"))
        auc = roc_auc(scored, F.col(f"{kind}_score"), F.col("actual_class") == 1, F.col("rows")).select("roc_auc")
        results.append(counts.crossJoin(auc).select(F.lit(name).alias("scorer"), "tp", "fp", "fn", "tn", "precision", "recall", "f1", "roc_auc"))  # one row each
    return reduce(DataFrame.union, results)


COMMON_PURCHASE_POINTS_SQL = f"""
WITH r AS (SELECT * FROM ({CARD_ROWS_SQL})),
     f AS (SELECT card_number, min(event_time) AS first_fraud FROM r WHERE actual_class = 1 GROUP BY 1),
     v AS (SELECT DISTINCT r.merchant, r.card_number, f.first_fraud FROM r LEFT JOIN f USING (card_number)
           WHERE r.merchant IS NOT NULL AND (f.first_fraud IS NULL OR r.event_time < f.first_fraud))
SELECT merchant, count(*)::BIGINT AS cards, count(first_fraud)::BIGINT AS defrauded_cards,
       floor((count(first_fraud) * 20000 + count(*)) / (2 * count(*)))::DOUBLE / 100 AS defrauded_pct
FROM v GROUP BY merchant
"""

_DRIFT_VALUES_SQL = " UNION ALL ".join(
    [f"SELECT '{n}' AS field, CASE WHEN NOT isnan({n}) THEN {n} END AS n, NULL::VARCHAR AS t, live FROM r" for n in DRIFT_NUMBERS]
    + [f"SELECT '{t}', NULL, {t}, live FROM r" for t in DRIFT_TEXTS]
)
_DRIFT_COLUMNS = ", ".join(DRIFT_NUMBERS + DRIFT_TEXTS)

INPUT_DRIFT_SQL = f"""
WITH r AS (
  SELECT {_DRIFT_COLUMNS}, false AS live FROM (SELECT DISTINCT * FROM txn_records)
  UNION ALL
  SELECT {_DRIFT_COLUMNS}, true FROM (
    SELECT d.* FROM ({DECODE_MESSAGES_SQL}) d JOIN txn_messages m USING ("partition", "offset")
    QUALIFY row_number() OVER (PARTITION BY m."key", m.value ORDER BY "partition", "offset") = 1)
), v AS ({_DRIFT_VALUES_SQL}),
c AS (SELECT field, n, t, count(*) FILTER (NOT live) AS o, count(*) FILTER (live) AS w FROM v GROUP BY ALL),
s AS (
  SELECT field, coalesce(sum(o) FILTER (n IS NOT NULL OR t IS NOT NULL), 0)::BIGINT AS archive_values,
         coalesce(sum(o) FILTER (n IS NULL AND t IS NULL), 0)::BIGINT AS archive_missing,
         coalesce(sum(w) FILTER (n IS NOT NULL OR t IS NOT NULL), 0)::BIGINT AS live_values,
         coalesce(sum(w) FILTER (n IS NULL AND t IS NULL), 0)::BIGINT AS live_missing
  FROM c GROUP BY field
), u AS (SELECT field, t, o, w, sum(o) OVER f AS ou, sum(w) OVER f AS wu FROM c WHERE n IS NOT NULL OR t IS NOT NULL WINDOW f AS (PARTITION BY field ORDER BY n)),
d AS (
  SELECT field, CASE WHEN any_value(t) IS NULL THEN max(abs(ou / nullif(archive_values, 0) - wu / nullif(live_values, 0)))
                ELSE sum(abs(o / nullif(archive_values, 0) - w / nullif(live_values, 0))) / 2 END AS distance
  FROM u JOIN s USING (field) GROUP BY field
)
SELECT s.*, distance FROM s LEFT JOIN d USING (field)
"""

BURST_RESPONSE_SQL = """
WITH f AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= INTERVAL 30 SECOND THEN 0 ELSE 1 END AS starts
  FROM txn_store WHERE producer_label = 'FRAUD' AND card_number IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY card_number ORDER BY "timestamp")
), r AS (
  SELECT *, sum(starts) OVER (PARTITION BY card_number ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS run FROM f
), b AS (
  SELECT card_number, run, min("timestamp") AS first_event_time, max("timestamp") AS last_event_time, count(*)::BIGINT AS burst_size,
         count(*) FILTER (is_fraud)::BIGINT AS flagged, sum(coalesce(amount, 0)) AS total_amount, min(processed_at) FILTER (is_fraud) AS alerted_at
  FROM r GROUP BY ALL HAVING count(*) >= 3
)
SELECT card_number, first_event_time, last_event_time, burst_size, flagged, total_amount, alerted_at,
       (epoch_us(alerted_at) - epoch_us(first_event_time)) / 1e6 AS seconds_to_alert,
       (SELECT coalesce(sum(coalesce(amount, 0)), 0) FROM r WHERE r.card_number = b.card_number AND r.run = b.run
          AND (b.alerted_at IS NULL OR r."timestamp" <= b.alerted_at)) AS lost_amount
FROM b
"""

CHOOSE_FRAUD_CUT_SQL = """
WITH s AS (SELECT * FROM txn_store WHERE actual_class IN (0, 1)),
     c AS (SELECT DISTINCT fraud_score AS cut FROM s),
     n AS (SELECT cut, count(*) FILTER (fraud_score >= cut AND actual_class = 1)::BIGINT AS tp, count(*) FILTER (fraud_score >= cut AND actual_class = 0)::BIGINT AS fp,
                  count(*) FILTER (fraud_score < cut AND actual_class = 1)::BIGINT AS fn, count(*) FILTER (fraud_score < cut AND actual_class = 0)::BIGINT AS tn,
                  coalesce(sum(amount) FILTER (fraud_score < cut AND actual_class = 1), 0) AS missed_amount,
                  coalesce(sum(amount) FILTER (fraud_score >= cut AND actual_class = 0), 0) AS stopped_amount
           FROM c, s GROUP BY cut),
     m AS (SELECT *, tp / (tp + fp) AS precision, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall, 2 * tp / (2 * tp + fp + fn) AS f1 FROM n)
SELECT cut, tp, fp, fn, tn, precision, recall, f1, missed_amount, stopped_amount, row_number() OVER (ORDER BY f1 DESC, cut DESC) = 1 AS best FROM m
"""
