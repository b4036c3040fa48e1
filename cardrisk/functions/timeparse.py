"""Event-time parsing of the message's ISO timestamp text."""

from __future__ import annotations

import time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, 'T' or one space, time, optional 1-6 digit fraction.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def parse_event_time(text: Column) -> Column:
    """ISO text to a UTC timestamp; null when the shape is wrong or the instant impossible.

    The session time zone must be UTC (see ``cardrisk.session.use_utc``).
    """
    normal = F.regexp_replace(text, "T", " ")
    parsed = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
    return F.when(text.rlike(EVENT_TIME_SHAPE), parsed).cast("timestamp")


def epoch_seconds(ts: Column) -> Column:
    """Timestamp to epoch seconds as a double, keeping microseconds."""
    return F.unix_micros(ts).cast("double") / F.lit(1_000_000.0)


def time_of_run() -> Column:
    """The present instant as one fixed timestamp, whatever the time zones of this machine and the session."""
    return F.timestamp_micros(F.lit(time.time_ns() // 1000))
