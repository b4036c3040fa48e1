"""Per-card transaction history without a hot card in one task.

A card's history is its rows in ``(event_time, sequence_index,
transaction_id nulls first)`` order.  One card may hold a large share of all
rows, so history is never computed with a plain ``PARTITION BY card`` window.
Instead rows are range-partitioned on ``(card, order)``: Spark samples the
keys, so a hot card is cut into several contiguous *segments* (one per range
partition it touches).  Windows run per ``(card, segment)``.

The range bounds come from a sample, so two executions of the same exchange
may cut segments differently.  The segmented rows, with their per-segment
window values, are therefore written once as a table under the shared
checkpoint folder, and everything after reads that table.

What a segment needs from the rows before it (their count, the last event
time, the last few amounts, the run in progress) comes from a *boundary
summary*: only a card that crosses a partition boundary has rows in more than
one segment, and each boundary is crossed by at most one card, so the summary
holds at most two rows per partition.  That bound makes it safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.functions.timeparse import parse_event_time
from cardrisk.sources.sinks import materialized

CARD = "card_number"
SEG = "_seg"
TIE = "_tie"
SLICE = "_slice"
#: A time slice is so many trailing windows long; a row in the last of them is counted in two slices.
SLICE_WINDOWS = 12
KEY_COLUMNS = ("event_time", "sequence_index", "transaction_id", "_amt_key", "merchant_category", "merchant", "country", TIE)


def history_order(columns: tuple[str, ...] = KEY_COLUMNS) -> list[Column]:
    """The history order; rows tied on it go by amount, category, merchant and country
    (nulls first), then a content hash."""
    return [F.col(c).asc_nulls_first() for c in columns]


def order_key(columns: tuple[str, ...] = KEY_COLUMNS) -> Column:
    """The history order as one comparable struct (nulls sort first, as in the order)."""
    return F.struct(*[F.col(c) for c in columns])


def _timed(records: DataFrame) -> DataFrame:
    return records.withColumn("event_time", parse_event_time(F.col("timestamp"))).where(F.col(CARD).isNotNull() & F.col("event_time").isNotNull())


def card_rows(records: DataFrame, trailing: int | None = None) -> DataFrame:
    """Distinct records with a card and a parseable event time.

    With ``trailing``, they come in the time slices that ``with_trailing_count`` needs for so many
    seconds.  Equal records share their card and slice, so one shuffle and one sort serve both steps.
    """
    cols = records.columns
    if trailing is None:
        unique = _timed(records.dropDuplicates())
    else:
        # Repeats are found by sorting, as the count needs this order anyway.
        copies = Window.partitionBy(CARD, SLICE, "event_time", *[c for c in cols if c != CARD]).orderBy("event_time")
        sliced = _in_slices(_timed(records), trailing).repartition(CARD, SLICE)
        unique = sliced.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in cols])  # a hash passes over nulls
    return unique.withColumns({"_amt_key": F.col("amount").cast("double"), TIE: F.xxhash64(*[F.col(c) for c in cols], missing)})


def _partitions(df: DataFrame, partitions: int | None) -> int:
    return partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def segmented(rows: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``(card, *order)`` and tag each row with its segment."""
    n = _partitions(rows, partitions)
    return rows.repartitionByRange(n, F.col(CARD), *order).withColumn(SEG, F.spark_partition_id())


def boundary_summary(seg: DataFrame, aggs: list[Column]) -> DataFrame:
    """``aggs`` per ``(card, segment)``, only for cards present in several segments.

    The first and last card of each segment are the only ones that can cross
    a boundary, so the result has at most two rows per segment.
    """
    ends = seg.groupBy(SEG).agg(F.min(CARD).alias("_first"), F.max(CARD).alias("_last"))
    crossing = (
        ends.select(SEG, F.explode(F.array("_first", "_last")).alias(CARD))
        .groupBy(CARD)
        .agg(F.countDistinct(SEG).alias("_segs"))
        .where(F.col("_segs") > 1)
        .select(CARD)
    )
    return seg.join(F.broadcast(crossing), CARD, "left_semi").groupBy(CARD, SEG).agg(*aggs)


def _attach(local: DataFrame, carry: DataFrame) -> DataFrame:
    """Join a bounded per-(card, segment) carry table onto the rows, broadcasting it."""
    return local.join(F.broadcast(carry), [CARD, SEG], "left")


def _seconds(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def with_history(
    rows: DataFrame,
    tail: int = 5,
    run_gap: float | None = None,
    rapid_seconds: float = 30.0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prior_txns``, ``seconds_since_last``, ``rapid`` and ``recent_amounts``.

    ``recent_amounts`` holds the last ``tail`` amounts up to and including the
    row, oldest first; null amounts stay as null elements.  With ``run_gap``,
    also ``run_start``: the order key of the first row of the row's run, where
    a run continues while each row is at most ``run_gap`` seconds after the
    card's previous row.
    """
    seg = segmented(rows, history_order(), partitions)
    w = Window.partitionBy(CARD, SEG).orderBy(*history_order())
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = seg.withColumns(
        {
            "_idx": F.row_number().over(w) - 1,
            "_prev_t": F.lag("event_time").over(w),
            "_recent": F.flatten(
                F.collect_list(F.array(F.col("amount").cast("double"))).over(w.rowsBetween(-(tail - 1), 0))
            ),
        }
    )
    if run_gap is not None:
        # Run starts seen inside the segment; the first row's status needs the carry.
        inner_start = (F.col("_idx") > 0) & (_seconds(F.col("event_time"), F.col("_prev_t")) > F.lit(float(run_gap)))
        local = local.withColumns(
            {
                "_lstart": F.max(F.when(inner_start, order_key())).over(upto),
                "_fkey": F.first(order_key()).over(upto),
            }
        )
    local = materialized(local, "card-history")

    aggs = [
        F.count(F.lit(1)).alias("_n"),
        F.max("event_time").alias("_last_t"),
        F.max_by("_recent", order_key()).alias("_last_recent"),
    ]
    if run_gap is not None:
        aggs += [F.min("event_time").alias("_first_t"), F.min(order_key()).alias("_first_key"),
                 F.max("_lstart").alias("_seg_lstart")]
    summary = boundary_summary(local, aggs)
    before = Window.partitionBy(CARD).orderBy(SEG)
    prior = before.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_offset"),
        F.lag("_last_t").over(before).alias("_carry_t"),
        F.flatten(F.collect_list("_last_recent").over(before.rowsBetween(-(tail - 1), -1))).alias("_carry_recent"),
    ]
    if run_gap is not None:
        prev_t = F.lag("_last_t").over(before)
        first_starts = prev_t.isNull() | (_seconds(F.col("_first_t"), prev_t) > F.lit(float(run_gap)))
        summary = summary.withColumn(
            "_own_start", F.coalesce(F.col("_seg_lstart"), F.when(first_starts, F.col("_first_key")))
        )
        carry_cols.append(F.max("_own_start").over(prior).alias("_carry_start"))
    carry = summary.select(CARD, SEG, *carry_cols)

    joined = _attach(local, carry)
    gap = F.when(F.col("_idx") == 0, F.col("_carry_t")).otherwise(F.col("_prev_t"))
    seconds = _seconds(F.col("event_time"), gap)
    empty = F.array().cast("array<double>")
    carried = F.coalesce(F.col("_carry_recent"), empty)
    full = F.concat(F.when(F.col("_idx") < tail - 1, carried).otherwise(empty), F.col("_recent"))
    recent = F.slice(full, F.greatest(F.size(full) - F.lit(tail - 1), F.lit(1)), tail)
    out = {
        "prior_txns": (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_idx")).cast("bigint"),
        "seconds_since_last": seconds,
        "rapid": F.coalesce(seconds < F.lit(float(rapid_seconds)), F.lit(False)),
        "recent_amounts": recent,
    }
    if run_gap is not None:
        first_gap = _seconds(F.col("_fkey.event_time"), F.col("_carry_t"))
        first_starts = F.col("_carry_t").isNull() | (first_gap > F.lit(float(run_gap)))
        out["run_start"] = F.coalesce(
            F.col("_lstart"), F.when(first_starts, F.col("_fkey")).otherwise(F.col("_carry_start"))
        )
    drop = ["_idx", "_prev_t", "_recent", "_offset", "_carry_t", "_carry_recent", "_lstart", "_fkey", "_carry_start"]
    return joined.withColumns(out).drop(*drop)


def with_prior_max(rows: DataFrame, value: str, out: str, order: tuple[str, ...] = KEY_COLUMNS, partitions: int | None = None) -> DataFrame:
    """Add the greatest ``value`` of the card's rows before each row, null for its first."""
    cols = rows.columns
    w = Window.partitionBy(CARD, SEG).orderBy(*history_order(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = materialized(segmented(rows, history_order(order), partitions).withColumn("_max", F.max(value).over(w)), "card-maxima")
    summary = boundary_summary(local, [F.max(value).alias("_segmax")])
    before = Window.partitionBy(CARD).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(CARD, SEG, F.max("_segmax").over(before).alias("_carried"))
    return _attach(local, carry).withColumn(out, F.greatest("_max", "_carried")).select(*cols, out)


def _in_slices(rows: DataFrame, seconds: int) -> DataFrame:
    """Tag rows with the start of their time slice; a row less than ``seconds`` before the next slice stands in that one too."""
    length = F.lit(SLICE_WINDOWS * seconds * 1_000_000)
    start = lambda at: at - F.pmod(at, length)
    now = F.unix_micros("event_time")
    return rows.withColumn(SLICE, F.explode(F.array_distinct(F.array(start(now), start(now + F.lit(seconds * 1_000_000))))))


def with_trailing_count(rows: DataFrame, seconds: int, out: str = "txns_in_window") -> DataFrame:
    """Count the card's rows with event time in ``[t - seconds, t]`` for each row.

    A card's history is cut into time slices, each with the rows of the last ``seconds`` before it, so
    every slice is counted by itself and a hot card is spread over many tasks.  The count is the rows up
    to ``t`` less those up to ``t - seconds``, as both only grow in time order, however dense the rows are.
    """
    sliced = rows if SLICE in rows.columns else _in_slices(rows, seconds)
    rows_until = lambda end: F.expr(f"count(*) over (partition by {CARD}, {SLICE} order by event_time range between unbounded preceding and {end})")
    count = rows_until("current row") - rows_until(f"interval '{seconds}.000001' second preceding")
    return sliced.withColumn(out, count).where(F.col(SLICE) <= F.unix_micros("event_time")).drop(SLICE)
