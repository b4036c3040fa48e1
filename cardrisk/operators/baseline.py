"""Card profiles and the clamped, rounded moving average of spend.

Each card starts from its stored profile, or, without one, from its first
transaction (that country as home, ``min(amount, cap)`` as average, that
category as the only usual one).  The average then moves row by row:
``a -> round(min((1 - alpha) * a + alpha * min(amount, cap), cap), 2)``, and a
null or NaN amount leaves it unchanged.

Rounding at every step makes the recurrence sequential, so it cannot be a
prefix sum.  A hot card is still spread over many tasks:

1. Rows are range-cut into segments (as in ``cardrisk.operators.history``)
   and each segment runs its rows in order.  A card whose first row is in the
   segment starts from its known average, so its rows are final.  Those of the
   card that continues from the previous segment stay open.  All are written once.
2. The open rows run from the lowest and the highest average any row can hold.
   The step is monotone, so the true average lies between those two runs, and
   each step brings them a fifth closer, down to a few cents after some fifty
   amounts.  From there every average still possible is followed.  Each segment
   reports one row: those first amounts, and where each possible average ended.
3. The driver walks these bounded reports (one per segment) and fixes each
   continuing card's true starting average.
4. Only the open rows run again, from known starts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.operators.history import CARD, KEY_COLUMNS, SEG, history_order, order_key, segmented
from cardrisk.session import ship_package
from cardrisk.sources.sinks import materialized

CAP = 5000.0
ALPHA = 0.2


def _first_row(rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Each card's first history row (one row per card; partial aggregation keeps a hot card cheap)."""
    first = F.min_by(
        F.struct(F.col("country").alias("c"), F.col("amount").alias("a"), F.col("merchant_category").alias("m")),
        order_key(order),
    )
    return rows.groupBy(CARD).agg(first.alias("_f"), F.min(order_key(order)).alias("_first_key"))


def card_start(rows: DataFrame, profiles: DataFrame, order: tuple[str, ...] = KEY_COLUMNS) -> DataFrame:
    """One row per card with history or a profile; ``order`` names the columns that order a card's rows.

    Columns: card_number, home_country, start_avg_amount, usual_categories,
    from_profile, _first_key (null without history).
    """
    firsts = _first_row(rows, order)
    prof = profiles.select(
        CARD, F.col("home_country").alias("_p_home"), F.col("avg_amount").cast("double").alias("_p_avg"),
        F.col("usual_categories").alias("_p_usual"), F.lit(True).alias("_has"),
    )
    amount = F.col("_f.a").cast("double")
    own_avg = F.when(amount.isNull() | F.isnan(amount), F.lit(None).cast("double")).otherwise(F.least(amount, F.lit(CAP)))
    own_usual = F.when(F.col("_f.m").isNull(), F.array().cast("array<string>")).otherwise(F.array(F.col("_f.m")))
    has = F.coalesce(F.col("_has"), F.lit(False))
    return firsts.join(prof, CARD, "full_outer").select(
        CARD,
        F.when(has, F.col("_p_home")).otherwise(F.col("_f.c")).alias("home_country"),
        F.when(has, F.col("_p_avg")).otherwise(own_avg).alias("start_avg_amount"),
        F.when(has, F.col("_p_usual")).otherwise(own_usual).alias("usual_categories"),
        has.alias("from_profile"),
        "_first_key",
    )


def step(a: float, amount: float | None, cap: float = CAP, alpha: float = ALPHA) -> float:
    """One move of the average; null or NaN amounts leave it unchanged."""
    if amount is None or math.isnan(amount):
        return a
    return round(min((1.0 - alpha) * a + alpha * min(amount, cap), cap), 2)


#: What a segment reports of its open rows: the amounts until few averages remain possible, those
#: averages and where each ended, and the rows' number, last amounts and last time.
_REPORT = "seg int, card string, amounts array<double>, possible array<double>, ends array<double>, n long, recent array<double>, time long"
#: So many neighbouring averages are few enough to follow each.
FEW = 10


def _between(low: float, high: float) -> list[float]:
    """Every rounded average from ``low`` to ``high``."""
    found = [low]
    while found[-1] < high:
        found.append(max(round(found[-1] + 0.01, 2), math.nextafter(found[-1], math.inf)))
    return found


class Continued:
    """The card that continues from the segment before, whose average is not known yet."""

    def __init__(self, low: float, high: float):
        self.low, self.high = low, high
        self.amounts: list[float] = []
        self.ends: dict[float, float] = {}

    def add(self, amount: float | None) -> None:
        if amount is None or math.isnan(amount):
            return
        if self.ends:
            moved = {end: step(end, amount) for end in set(self.ends.values())}
            self.ends = {start: moved[end] for start, end in self.ends.items()}
            return
        self.amounts.append(amount)
        self.low, self.high = step(self.low, amount), step(self.high, amount)
        if self.low == self.high or self.high - self.low < FEW * max(0.01, math.ulp(self.low)):
            self.ends = {a: a for a in _between(self.low, self.high)}

    @staticmethod
    def end(report: dict, start: float) -> float:
        """Where the card's average ends when it enters the segment at ``start``."""
        if start == -math.inf:
            return start
        for amount in report["amounts"]:
            start = step(start, amount)
        return dict(zip(report["possible"], report["ends"])).get(start, start)


def _own_start(start: float | None) -> float:
    return 0.0 if start is None or math.isnan(start) else start


def _lists(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))


def _with_columns(batch: pa.RecordBatch, new: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in new and n not in ("_is_first", "_start")]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *new.values()], [*kept, *new])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The averages of one segment's rows; those of the card that continues from the segment before stay open."""
    card, average, time, is_open, done = None, 0.0, None, False, 0
    for batch in batches:
        found = []
        for at, is_first, start, amount, now in _lists(batch, CARD, "_is_first", "_start", "amount", "_time"):
            if at != card:
                is_open = card is None and not is_first
                card, average, time = at, _own_start(start), None
            before = average
            average = step(average, amount)
            found.append((None, None, None, True) if is_open else (before, average, time, False))
            time = now
        before, after, previous, opened = zip(*found) if found else ((), (), (), ())
        yield _with_columns(batch, {
            "_pos": pa.array(range(done, done + len(found)), pa.int64()), "_open": pa.array(opened, pa.bool_()),
            "_previous": pa.array(previous, pa.int64()), "avg_before": pa.array(before, pa.float64()), "avg_after": pa.array(after, pa.float64()),
        })
        done += len(found)


#: One row per card whose first row is in the segment, and every open row.
_END = (
    f"{SEG} int, {CARD} string, _pos long, _open boolean, amount double, _time long, avg_after double, "
    "recent array<double>, n long, low double, high double"
)
_END_KINDS = (pa.int32(), pa.string(), pa.int64(), pa.bool_(), pa.float64(), pa.int64(), pa.float64(), pa.list_(pa.float64()), pa.int64(), pa.float64(), pa.float64())


def _walk_to_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like ``_walk``, with only the last state of each card.  Before a card's first row stands one that only holds its start."""
    names, out, state, is_open, done = [f.split()[0] for f in _END.split(", ")], [], None, False, 0

    def rows() -> pa.RecordBatch:
        columns = zip(*out) if out else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, _END_KINDS)], names)

    for batch in batches:
        for seg, card, is_first, start, amount, now in _lists(batch, SEG, CARD, "_is_first", "_start", "amount", "_time"):
            if state is None or card != state[1]:
                if state is not None and not is_open:
                    out.append(tuple(state))
                is_open = state is None and not is_first
                own = _own_start(start)
                state = [seg, card, done, False, None, None, own, [], 0, min(own, 0.0) if own > -math.inf else 0.0, max(own, CAP)]
            if is_first:
                pass
            elif is_open:
                out.append((seg, card, done, True, amount, now, None, None, None, None, None))
            else:
                low = amount if amount is not None and -math.inf < amount < state[9] else state[9]
                state[2], state[5], state[6], state[7], state[8], state[9] = done, now, step(state[6], amount), [*state[7][-4:], amount], state[8] + 1, low
            done += 1
        yield rows()
        out.clear()
    if state is not None and not is_open:
        out.append(tuple(state))
        yield rows()


def _reports(low: float, high: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = []
        for batch in batches:
            for seg, card, amount, now in _lists(batch, SEG, CARD, "amount", "_time"):
                if not done or done[-1]["seg"] != seg:
                    done.append({"seg": seg, "card": card, "continued": Continued(low, high), "n": 0, "recent": []})
                report = done[-1]
                report["continued"].add(amount)
                report |= {"n": report["n"] + 1, "recent": [*report["recent"][-4:], amount], "time": now}
        for report in done:
            continued = report.pop("continued")
            report |= {"amounts": continued.amounts, "possible": list(continued.ends), "ends": list(continued.ends.values())}
        if done:
            kinds = {"seg": pa.int32(), "card": pa.string(), "n": pa.int64(), "time": pa.int64()}
            names = ("seg", "card", "amounts", "possible", "ends", "n", "recent", "time")
            yield pa.RecordBatch.from_pylist(done, pa.schema([(n, kinds.get(n, pa.list_(pa.float64()))) for n in names]))

    return run


def _values(starts: dict[int, tuple[float, int | None]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The averages of open rows, from each segment's known start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, average, time = None, 0.0, None
        for batch in batches:
            before, after, previous = [], [], []
            for seg, amount, now in _lists(batch, SEG, "amount", "_time"):
                if at != seg:
                    at, (average, time) = seg, starts[seg]
                before.append(average)
                previous.append(time)
                average, time = step(average, amount), now
                after.append(average)
            yield _with_columns(batch, {"_previous": pa.array(previous, pa.int64()), "avg_before": pa.array(before, pa.float64()), "avg_after": pa.array(after, pa.float64())})

    return run


def _resolve(reports: list[dict], closed: dict[int, tuple]) -> None:
    """Walk segments in order and add each continuing card's ``start``, its ``end`` and the time ``before`` it.

    ``closed`` holds, per segment, its last card with known averages, where that ended, and its last time.
    """
    opened = {r["seg"]: r for r in reports}
    card, average, time = None, None, None
    for seg in sorted({*opened, *closed}):
        if r := opened.get(seg):
            if card != r["card"]:
                raise RuntimeError(f"segment {seg} continues a card the previous segment did not end with")
            r |= {"start": average, "before": time, "end": Continued.end(r, average)}
            average, time = r["end"], r["time"]
        card, average, time = closed.get(seg, (card, average, time))


def _in_segments(rows: DataFrame, start: DataFrame, partitions: int | None, order: tuple[str, ...], time: str | None, facts: tuple[str, ...] = ()) -> DataFrame:
    """Rows with their card's start, in history order within each segment."""
    ship_package(rows.sparkSession)
    info = start.select(CARD, F.nanvl("start_avg_amount", F.lit(0.0)).alias("_start"), "_first_key", *facts)
    joined = (
        rows.withColumn("amount", F.col("amount").cast("double"))
        .join(info, CARD, "left")
        .withColumn("_is_first", order_key(order).eqNullSafe(F.col("_first_key")))
        .withColumn("_time", F.unix_micros(time) if time else F.lit(None).cast("long"))
        .drop("_first_key")
    )
    return segmented(joined, history_order(order), partitions).sortWithinPartitions(CARD, *history_order(order))


def _open_segments(seg: DataFrame, low: float | None, high: float | None) -> list[dict]:
    """The resolved report of each segment with open rows: one bounded row per segment."""
    in_order = seg.where("_open").select(SEG, CARD, "_pos", "amount", "_time").repartition(SEG).sortWithinPartitions(SEG, "_pos")
    reports = [r.asDict() for r in in_order.mapInArrow(_reports(low or 0.0, high or CAP), _REPORT).collect()]
    last = seg.where(~F.col("_open")).groupBy(SEG).agg(F.max_by(F.struct(CARD, "avg_after", "_time"), "_pos").alias("last"))
    _resolve(reports, {r[SEG]: tuple(r["last"]) for r in last.collect()})
    return reports


def with_spend_baseline(
    rows: DataFrame, start: DataFrame, partitions: int | None = None, order: tuple[str, ...] = KEY_COLUMNS,
    time: str | None = None, facts: tuple[str, ...] = (),
) -> DataFrame:
    """Add ``avg_before`` and ``avg_after`` to history rows (from ``card_rows``, or others with their own ``order``).

    With ``time``, a timestamp column, also ``seconds_since_last``.  ``facts`` names columns of ``start`` to add.
    """
    ordered = _in_segments(rows, start, partitions, order, time, facts)
    kept = StructType([f for f in ordered.schema if f.name not in ("_is_first", "_start")])
    added = StructType().add("_pos", "long").add("_open", "boolean").add("_previous", "long").add("avg_before", "double").add("avg_after", "double")
    seg = materialized(ordered.mapInArrow(_walk, StructType(kept.fields + added.fields)), "spend-segments")
    # Every finite average lies between these: starts, capped amounts and 0 bound each step.
    amount = F.when(~F.isnan("amount") & (F.col("amount") > F.lit(-math.inf)), F.least("amount", F.lit(CAP)))
    first = F.when(F.col("avg_before") > F.lit(-math.inf), F.col("avg_before"))
    b = seg.agg(F.min(F.least(first, amount, F.lit(0.0))).alias("low"), F.max(F.greatest(first, F.lit(CAP))).alias("high")).first()
    starts = {r["seg"]: (r["start"], r["before"]) for r in _open_segments(seg, b["low"], b["high"])}
    again = seg.where("_open").repartition(SEG).sortWithinPartitions(SEG, "_pos").mapInArrow(_values(starts), seg.schema)
    out = seg.where(~F.col("_open")).unionByName(again)
    if time:
        out = out.withColumn("seconds_since_last", (F.col("_time") - F.col("_previous")).cast("double") / F.lit(1_000_000.0))
    return out.drop(SEG, "_pos", "_open", "_previous", "_time")


def spend_ends(rows: DataFrame, start: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each card's state after its last history row: ``avg_after``, ``event_time``, ``txn_count`` and its last five amounts.

    Only one row per card leaves a segment, so no row's own values are written.  Each card's start is sorted in before
    its first row, so history rows move once, by their order, and are not joined.
    """
    ship_package(rows.sparkSession)
    narrow = rows.select(CARD, *KEY_COLUMNS, F.lit(None).cast("double").alias("_start"), F.lit(False).alias("_is_first"))
    begin = start.where(F.col("_first_key").isNotNull()).select(
        CARD, *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in KEY_COLUMNS], F.nanvl("start_avg_amount", F.lit(0.0)).alias("_start"), F.lit(True).alias("_is_first"))
    ordered = segmented(narrow.unionByName(begin), history_order(), partitions).sortWithinPartitions(CARD, *history_order())
    seg = materialized(ordered.select(
        SEG, CARD, "_is_first", "_start", F.col("_amt_key").alias("amount"), F.unix_micros("event_time").alias("_time")).mapInArrow(_walk_to_ends, _END), "spend-ends")
    amount = F.when(~F.isnan("amount") & (F.col("amount") > F.lit(-math.inf)), F.least("amount", F.lit(CAP)))
    b = seg.agg(F.min(F.least("low", amount, F.lit(0.0))).alias("low"), F.max("high").alias("high")).first()
    crossing = [(r["seg"], r["card"], r["time"], r["end"], r["recent"], r["n"]) for r in _open_segments(seg, b["low"], b["high"])]
    columns = f"{SEG} int, {CARD} string, _time long, avg_after double, recent array<double>, n long"
    ends = seg.where(~F.col("_open")).select(SEG, CARD, "_time", "avg_after", "recent", "n").unionByName(rows.sparkSession.createDataFrame(crossing, columns))
    parts = F.array_sort(F.collect_list(F.struct(SEG, "_time", "avg_after", "recent", "n")))  # one per segment that the card is in
    recent = F.flatten(F.col("parts.recent"))
    return ends.groupBy(CARD).agg(parts.alias("parts"), F.sum("n").alias("txn_count")).select(
        CARD, F.element_at("parts", -1)["avg_after"].alias("avg_after"), F.timestamp_micros(F.element_at("parts", -1)["_time"]).alias("event_time"),
        "txn_count", F.slice(recent, F.greatest(F.size(recent) - 4, F.lit(1)), 5).alias("recent_amounts"),
    )


def spend_step_column(a: Column, amount: Column) -> Column:
    """The same step as a column expression (for one step at a time, as on a stream)."""
    x = amount.cast("double")
    moved = F.round(F.least(F.lit(1.0 - ALPHA) * a + F.lit(ALPHA) * F.least(x, F.lit(CAP)), F.lit(CAP)), 2)
    return F.when(x.isNull() | F.isnan(x), a).otherwise(moved)
