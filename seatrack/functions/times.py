"""Zone-less report times.

The feed writes times as day-first wall-clock text (``25/03/2024 00:01:05``), sometimes without
leading zeros (``1/3/2024 0:0:7``). They carry no zone, so they are parsed into
``timestamp_ntz`` values and never shifted: 31/03/2024 02:30:00 stays 02:30 even in a session
zone where that hour does not exist.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/four-digit year, then hour:minute:second, each field with or without a leading zero.
# ``\z`` is the very end, where ``$`` would also allow a line break after the time.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_day_first(text: Column) -> Column:
    """The zone-less time the text denotes, or NULL if it is missing or not a valid time.

    Invalid dates (31/02/2024), out-of-range fields (hour 25, second 60) and other formats
    (ISO text) give NULL.

    Texts with all their zeros, which are nearly all, are cut by position: regular expressions take
    many times longer than everything else that is done with a report.
    """
    fields = [F.regexp_extract(text, DAY_FIRST_PATTERN, i).cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = fields
    padded = F.translate(text, "123456789", "000000000") == "00/00/0000 00:00:00"
    date = [F.substring(text, at, size) for at, size in ((7, 4), (4, 2), (1, 2))]
    return F.when(
        padded, F.concat(F.concat_ws("-", *date), F.substring(text, 11, 9)).try_cast("timestamp_ntz")
    ).when(
        text.rlike(DAY_FIRST_PATTERN) & (second <= 59),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def require_day_first(text: Column, label: str, allow_null: bool) -> Column:
    """Like :func:`parse_day_first`, but the query fails on text that is not a valid time.

    With ``allow_null`` a missing text gives NULL; otherwise a missing text fails too. The
    failure is raised inside the plan, so no rows are returned when any row is bad.
    """
    message = F.concat(
        F.lit(f"unparseable {label}: '"), F.coalesce(text, F.lit("<missing>")), F.lit("'")
    )
    error = F.raise_error(message).cast("timestamp_ntz")
    # Named once, so that each text is parsed once.
    return F.coalesce(parse_day_first(text), F.when(text.isNotNull(), error) if allow_null else error)


def epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a zone-less time, as a double, with no zone shift."""
    days = F.unix_date(F.to_date(ts)).cast("long")
    seconds = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return seconds.cast("double")


def from_epoch_seconds(seconds: Column) -> Column:
    """The zone-less time a number of seconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", F.round(seconds * 1_000_000).cast("long"), _epoch())
