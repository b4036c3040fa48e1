"""Reports over the scored store, the merchant changelog and the batch metrics.

All reports are grouped aggregates with map-side partial aggregation (so a hot
merchant or country only makes one partial row per task) followed, where the
report is a top-k, by ``TakeOrderedAndProject`` on the small aggregated
result.  Percentages and means are rounded half-up from exact integer sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.numeric import LARGE_AMOUNT, ratio_half_up, round_binary, units
from cardrisk.functions.ordered import running_sums
from cardrisk.operators.scoring import LABEL_FRAUD, LABEL_LEGIT, LABEL_SUSPICIOUS, LABELS, latency_ms


def _is(label: str) -> Column:
    return F.col("fraud_label") == F.lit(label)


def _pct(num: Column, den: Column, digits: int = 2) -> Column:
    return ratio_half_up(num * F.lit(100), den, digits)


def _mean_amount() -> Column:
    """Mean of non-null decimal(10,2) amounts to 2 decimals, half-up; null if none."""
    return ratio_half_up(units(F.sum("amount"), 2), F.count("amount") * F.lit(100), 2)


def _mean_score(col: str = "fraud_score") -> Column:
    return ratio_half_up(units(F.sum(col), 3), F.count(col) * F.lit(1000), 3)


def overall_stats(store: DataFrame) -> DataFrame:
    """One row of totals per label, fraud percentage, means and the last update."""
    return store.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(LABEL_FRAUD)).alias("fraud"),
        F.count_if(_is(LABEL_SUSPICIOUS)).alias("suspicious"),
        F.count_if(_is(LABEL_LEGIT)).alias("legit"),
        _pct(F.count_if(_is(LABEL_FRAUD)), F.count(F.lit(1))).alias("fraud_pct"),
        _mean_score().alias("avg_score"),
        _mean_amount().alias("avg_amount"),
        F.max("processed_at").alias("last_updated"),
    )


def fraud_rate_by_minute(store: DataFrame, n: int = 20) -> DataFrame:
    """Per processing minute, the newest ``n`` minutes with rows, oldest first."""
    per_minute = store.groupBy(F.date_trunc("minute", F.col("processed_at")).alias("minute")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(LABEL_FRAUD)).alias("fraud_count"),
        F.count_if(_is(LABEL_SUSPICIOUS)).alias("suspicious_count"),
    )
    newest = per_minute.orderBy(F.col("minute").desc()).limit(n)
    return newest.select(
        "minute",
        "total",
        "fraud_count",
        "suspicious_count",
        _pct(F.col("fraud_count"), F.col("total")).alias("fraud_pct"),
        _pct(F.col("suspicious_count"), F.col("total")).alias("suspicious_pct"),
    ).orderBy("minute")


def merchant_summary(rows: DataFrame) -> DataFrame:
    """Per merchant and category: counts, fraud percentage, mean amount and score."""
    return rows.groupBy("merchant", "merchant_category").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(LABEL_FRAUD)).alias("fraud_count"),
        F.count_if(_is(LABEL_SUSPICIOUS)).alias("suspicious_count"),
        _pct(F.count_if(_is(LABEL_FRAUD)), F.count(F.lit(1))).alias("fraud_pct"),
        _mean_amount().alias("avg_amount"),
        _mean_score().alias("avg_score"),
    )


def top_merchants(store: DataFrame, n: int = 10) -> DataFrame:
    """Merchants with the most fraud; ties by percentage, then names (nulls first)."""
    return merchant_summary(store).orderBy(
        F.col("fraud_count").desc(),
        F.col("fraud_pct").desc(),
        F.col("merchant").asc_nulls_first(),
        F.col("merchant_category").asc_nulls_first(),
    ).limit(n)


def label_distribution(store: DataFrame) -> DataFrame:
    """Rows per label, the three standard labels always present, largest first."""
    spark = store.sparkSession
    counts = store.groupBy("fraud_label").agg(F.count(F.lit(1)).alias("count"))
    standard = spark.createDataFrame([(lbl, 0) for lbl in LABELS], "fraud_label string, count bigint")
    return (
        counts.unionByName(standard)
        .groupBy("fraud_label")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .orderBy(F.col("count").desc(), F.col("fraud_label").asc_nulls_first())
    )


def top_countries(store: DataFrame, n: int = 10) -> DataFrame:
    """Countries by fraud count; countries without fraud still qualify."""
    per_country = store.groupBy("country").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(LABEL_FRAUD)).alias("fraud_count"),
    )
    return (
        per_country.withColumn("fraud_pct", _pct(F.col("fraud_count"), F.col("total")))
        .orderBy(F.col("fraud_count").desc(), F.col("country").asc_nulls_first())
        .limit(n)
    )


FEED_COLUMNS = (
    "transaction_id",
    "amount",
    "merchant",
    "merchant_category",
    "country",
    "fraud_score",
    "fraud_label",
    "producer_label",
    "anomaly_score",
    "timestamp",
    "processed_at",
)
_AS_DOUBLE = ("amount", "fraud_score", "anomaly_score")


def _feed(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.select([F.col(c).cast("double").alias(c) if c in _AS_DOUBLE else F.col(c) for c in columns])


def latest_transactions(store: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` rows by processing time (ties by id)."""
    newest = store.orderBy(F.col("processed_at").desc(), F.col("transaction_id").asc()).limit(n)
    return _feed(newest, FEED_COLUMNS)


ALERT_COLUMNS = tuple(c for c in FEED_COLUMNS if c not in ("fraud_label", "processed_at"))


def latest_alerts(store: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` FRAUD rows."""
    newest = (
        store.where(_is(LABEL_FRAUD))
        .orderBy(F.col("processed_at").desc(), F.col("transaction_id").asc())
        .limit(n)
    )
    return _feed(newest, ALERT_COLUMNS)


def batch_label_counts(store: DataFrame) -> DataFrame:
    """Rows per label in each micro-batch; legit is the remainder."""
    counts = store.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(_is(LABEL_FRAUD)).alias("fraud"),
        F.count_if(_is(LABEL_SUSPICIOUS)).alias("suspicious"),
    )
    return counts.withColumn("legit", F.col("total") - F.col("fraud") - F.col("suspicious"))


def batch_metrics(store: DataFrame) -> DataFrame:
    """Per micro-batch: latest processing time, size and mean latency (unrounded)."""
    return store.groupBy("batch_id").agg(
        F.max("processed_at").alias("recorded_at"),
        F.count(F.lit(1)).alias("batch_size"),
        F.avg(latency_ms(F.col("processed_at"), F.col("produced_at"))).alias("avg_latency_ms"),
    )


def latest_recorded_at(metrics: DataFrame) -> dt.datetime | None:
    """The newest ``recorded_at``: one scalar, used as the default clock."""
    return metrics.agg(F.max("recorded_at")).first()[0]


def latency_series(
    metrics: DataFrame, as_of: dt.datetime | None = None, seconds: int = 60, max_batches: int | None = 20
) -> DataFrame:
    """Health rows of the last ``seconds`` up to ``as_of``, newest first, at most ``max_batches``.

    ``as_of`` becomes a literal, so the time filter is pushed into the scan.
    """
    if as_of is None:
        as_of = latest_recorded_at(metrics)
    if as_of is None:
        return metrics.select("recorded_at", "batch_size", "avg_latency_ms").limit(0)
    start = as_of - dt.timedelta(seconds=seconds)
    picked = metrics.where((F.col("recorded_at") >= F.lit(start)) & (F.col("recorded_at") <= F.lit(as_of))).orderBy(
        F.col("recorded_at").desc(), F.col("batch_size").asc(), F.col("avg_latency_ms").asc_nulls_first()
    )
    if max_batches is not None:
        picked = picked.limit(max_batches)
    return picked.select("recorded_at", "batch_size", "avg_latency_ms")


def stream_health(
    metrics: DataFrame, as_of: dt.datetime | None = None, seconds: int = 60, max_batches: int | None = 20
) -> DataFrame:
    """Records, mean batch latency (2 decimals) and throughput over the window; zeros when empty."""
    rows = latency_series(metrics, as_of, seconds, max_batches)
    return rows.agg(
        F.coalesce(F.sum("batch_size"), F.lit(0)).cast("bigint").alias("recent_records_60s"),
        F.coalesce(round_binary(F.avg("avg_latency_ms"), 2), F.lit(0.0)).alias("avg_latency_ms"),
        (F.coalesce(F.sum("batch_size"), F.lit(0)).cast("double") / F.lit(float(seconds))).alias("throughput_per_s"),
    )


WINDOW_KEY = ("window_start", "merchant", "merchant_category")


def current_merchant_stats(changelog: DataFrame) -> DataFrame:
    """Newest version of each window, merchant and category (never summed).

    ``max_by`` over (updated_at, batch_id) is a partial aggregate, so versions
    collapse map-side instead of sorting each group.
    """
    others = [c for c in changelog.columns if c not in WINDOW_KEY]
    newest = changelog.groupBy(*WINDOW_KEY).agg(
        F.max_by(F.struct(*others), F.struct("updated_at", "batch_id")).alias("_v")
    )
    return newest.select(
        "window_start",
        F.col("_v.window_end").alias("window_end"),
        "merchant",
        "merchant_category",
        *[F.col(f"_v.{c}").alias(c) for c in others if c != "window_end"],
    )


#: The exact sums of a merchant window, from which its figures follow; sums of parts of a window can be added.
WINDOW_SUMS = (
    ("total_transactions", "long"), ("fraud_count", "long"), ("suspicious_count", "long"), ("amounts", "long"), ("millionths", "decimal(38,0)"),
    ("plain_amount", "double"), ("largest_amount", "double"), ("scores", "long"), ("thousandths", "decimal(38,0)"),
)


def window_shares(amount: str = "amount", score: str = "fraud_score") -> list[Column]:
    """What one row adds to each of ``WINDOW_SUMS``.

    Amounts are summed exactly in millionths, and in floating point too for those that are too large for that.
    """
    value = F.when(~F.isnan(F.col(amount).cast("double")), F.col(amount))
    size, points = F.abs(value.cast("double")), units(F.col(score), 3)
    columns = [
        F.lit(1), _is(LABEL_FRAUD).cast("int"), _is(LABEL_SUSPICIOUS).cast("int"), value.isNotNull().cast("int"),
        F.when(size < LARGE_AMOUNT, units(F.when(size < LARGE_AMOUNT, value), 6)), value.cast("double"), size, points.isNotNull().cast("int"), points,
    ]
    empty = {"long": F.lit(0), "double": F.lit(0.0), "decimal(38,0)": F.lit(0)}
    return [F.coalesce(c, empty[kind]).cast(kind).alias(name) for c, (name, kind) in zip(columns, WINDOW_SUMS)]


def add_window_sums() -> list[Column]:
    """Aggregates that add up ``WINDOW_SUMS``."""
    return [(F.max(name) if name == "largest_amount" else F.sum(name).cast(kind)).alias(name) for name, kind in WINDOW_SUMS]


def window_figures() -> list[Column]:
    """The counts, rate and means of a window from its sums."""
    total, amounts = F.col("total_transactions"), F.col("amounts")
    exact = ratio_half_up(F.col("millionths"), amounts * F.lit(1_000_000), 2)
    # A sum of very large amounts is rounded, but their mean is never beyond the largest of them.
    rough, largest = F.try_divide("plain_amount", amounts.cast("double")), F.col("largest_amount")
    rough = F.when(F.abs(rough) > largest, F.signum(rough) * largest).otherwise(rough)
    return [
        total, F.col("fraud_count"), F.col("suspicious_count"), ratio_half_up(F.col("fraud_count"), total, 4).alias("fraud_rate"),
        F.when(largest >= LARGE_AMOUNT, rough).otherwise(exact).alias("avg_amount"),
        ratio_half_up(F.col("thousandths"), F.col("scores") * F.lit(1000), 3).alias("avg_fraud_score"),
    ]


def merchant_window_stats(rows: DataFrame, time_col: str = "timestamp", size: str = "1 minute") -> DataFrame:
    """Tumbling event-time windows by merchant and category.

    ``amount`` may be a decimal or a double (NaN is skipped); ``fraud_score`` is
    taken at 3 decimals.
    """
    shares = rows.where(F.col(time_col).isNotNull()).select(F.window(F.col(time_col), size).alias("w"), "merchant", "merchant_category", *window_shares())
    sums = shares.groupBy("w", "merchant", "merchant_category").agg(*add_window_sums())
    return sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "merchant", "merchant_category", *window_figures())


def label_agreement(store: DataFrame) -> DataFrame:
    """Cross-count of scorer label, sender label and ground truth."""
    return store.groupBy("fraud_label", "producer_label", "actual_class").agg(F.count(F.lit(1)).alias("rows"))


def _rows_where(condition: Column, rows: Column | None) -> Column:
    """How many rows meet the condition, each row standing for ``rows`` equal ones if given."""
    return F.count_if(condition) if rows is None else F.coalesce(F.sum(F.when(condition, rows)), F.lit(0))


def confusion_metrics(df: DataFrame, flag: Column, truth: Column, rows: Column | None = None) -> DataFrame:
    """tp, fp, fn, tn and precision, recall, F1 (0 on a zero denominator); ``rows`` is how many rows each one stands for."""
    counts = df.agg(
        _rows_where(flag & (truth == 1), rows).alias("tp"),
        _rows_where(flag & (truth == 0), rows).alias("fp"),
        _rows_where(~flag & (truth == 1), rows).alias("fn"),
        _rows_where(~flag & (truth == 0), rows).alias("tn"),
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")), F.lit(0.0))
    with_pr = counts.withColumns({"precision": p, "recall": r})
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return with_pr.withColumn("f1", f1)


def rule_scorer_metrics(store: DataFrame) -> DataFrame:
    """The live scorer's FRAUD flag against ground truth."""
    known = store.where(F.col("actual_class").isin(0, 1))
    m = confusion_metrics(known, F.coalesce(F.col("is_fraud"), F.lit(False)), F.col("actual_class"))
    return m.select(
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
        "tp", "fp", "fn", "tn", "precision", "recall", "f1",
    )


def roc_auc(df: DataFrame, score: Column, positive: Column, rows: Column | None = None) -> DataFrame:
    """Exact ROC AUC with ties worth one half; every distinct score is a threshold.

    Rows are first reduced to one row per distinct score (partial aggregation),
    then negatives below each score come from a range-partitioned running sum.
    ``rows`` is how many rows each one stands for.
    """
    per_score = df.groupBy(score.alias("_s")).agg(
        _rows_where(positive, rows).alias("_pos"), _rows_where(~positive, rows).alias("_neg")
    )
    cum = running_sums(per_score, [F.col("_s")], {"_cum_neg": F.col("_neg")})
    return cum.agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * ((F.col("_cum_neg") - F.col("_neg")).cast("double") + F.col("_neg") * 0.5)).alias("_num"),
    ).select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when(
            (F.col("positives") > 0) & (F.col("negatives") > 0),
            F.col("_num") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
        ).alias("roc_auc"),
    )


def rule_scorer_auc(store: DataFrame) -> DataFrame:
    """ROC AUC of the stored fraud score against ground truth."""
    known = store.where(F.col("actual_class").isin(0, 1))
    return roc_auc(known, F.col("fraud_score"), F.col("actual_class") == 1)
