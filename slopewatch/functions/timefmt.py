"""Time helpers for naive wall-clock timestamps (``timestamp_ntz``).

Every helper here is a pure ``Column -> Column`` expression that works on
``timestamp_ntz`` values without consulting the session time zone, so the
results are the same on any cluster configuration.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts used by the results table and the reports.
SLOT_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
FETCH_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

SLOT_MINUTES = 10
MICROS_PER_MINUTE = 60_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: _dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(value))


EPOCH_TEXT = "1970-01-01 00:00:00"


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time, with no time zone applied."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit(EPOCH_TEXT)), col_of(ts))


def micros_interval(micros: Column) -> Column:
    """A day-time interval of ``micros`` microseconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)"))


def floor_micros(ts: Column | str, unit_micros: int) -> Column:
    """Floor a wall-clock time to a multiple of ``unit_micros`` since the epoch (zone-free)."""
    t = col_of(ts)
    return t - micros_interval(F.pmod(epoch_micros(t), F.lit(unit_micros)))


def floor_minutes(ts: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` (10:07:03 gives 10:00:00 for ten minutes)."""
    return floor_micros(ts, minutes * MICROS_PER_MINUTE)


def next_slot(ts: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """The result slot a run at ``ts`` writes: floor to ten minutes, plus ten.

    10:00:00 gives 10:10:00 and 10:09:59 gives 10:10:00, so this is not a ceiling.
    """
    return floor_minutes(ts, minutes) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def next_slot_py(run_time: _dt.datetime, minutes: int = SLOT_MINUTES) -> _dt.datetime:
    floored = run_time.replace(minute=run_time.minute - run_time.minute % minutes, second=0, microsecond=0)
    return floored + _dt.timedelta(minutes=minutes)


def _wall_seconds_text(ts: Column | str) -> Column:
    # the text form of a timestamp_ntz is its wall-clock value; date_format would go through the session zone
    return F.substring(col_of(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def slot_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a wall-clock time (fraction dropped)."""
    return _wall_seconds_text(ts)


def fetch_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a wall-clock time (fraction dropped)."""
    return F.regexp_replace(_wall_seconds_text(ts), " ", "T")


def source_time_text(ts: Column | str) -> Column:
    """Reading time as written into remarks: seconds, plus six fraction digits only when there is one."""
    t = col_of(ts)
    frac = F.pmod(epoch_micros(t), F.lit(1_000_000))
    return F.when(frac == 0, _wall_seconds_text(t)).otherwise(
        F.concat(_wall_seconds_text(t), F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    )


def compact_minute_path(ts: Column | str) -> Column:
    """``yyyy/MMdd/HHmm`` of a wall-clock time, as used by report archive folders."""
    s = _wall_seconds_text(ts)
    return F.concat(
        F.substring(s, 1, 4), F.lit("/"), F.substring(s, 6, 2), F.substring(s, 9, 2), F.lit("/"),
        F.substring(s, 12, 2), F.substring(s, 15, 2),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down (towards minus infinity)."""
    return F.floor(micros_between(start, end) / F.lit(MICROS_PER_MINUTE)).cast("bigint")


def hours_ago(ts: Column | str, hours: int = 24) -> Column:
    return col_of(ts) - F.make_dt_interval(F.lit(0), F.lit(hours))


# Logger date-times: slash or dash between the date fields (the same one twice), padding optional.
_LOGGER_TIME_PATTERN = r"^\d{4}([/-])\d{1,2}\1\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"


def parse_logger_time(text: Column | str) -> Column:
    """Parse ``yyyy/M/d H:m:s`` or ``yyyy-M-d H:m:s`` into ``timestamp_ntz``; NULL if invalid.

    Invalid calendar values (month 13, 30 February, hour 24, second 60) give NULL as well.
    One pattern test and one cast per value.
    """
    t = col_of(text)
    return F.when(t.rlike(_LOGGER_TIME_PATTERN), F.replace(t, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))


def parse_slot_text(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional fraction; NULL if invalid."""
    t = col_of(text)
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d{1,6})?)$"
    parts = [F.regexp_extract(t, pattern, i) for i in range(1, 7)]
    return F.when(
        t.rlike(pattern) & (parts[5].cast("decimal(8,6)") < 60),
        F.try_make_timestamp_ntz(*[p.cast("int") for p in parts[:5]], parts[5].cast("decimal(8,6)")),
    )


def epoch_micros_to_local_text(micros: Column | str, zone: str) -> Column:
    """Epoch microseconds to local ISO text (``yyyy-MM-ddTHH:mm:ss``) in ``zone``; fraction dropped."""
    seconds = (col_of(micros).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    utc_wall = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds
    )
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return fetch_text(local)


def run_index_from(ts: Column | str, first_run: _dt.datetime, step_minutes: int = SLOT_MINUTES) -> Column:
    """Index k of the first run ``first_run + k * step`` at or after ``ts`` (0 for earlier rows)."""
    step = step_minutes * MICROS_PER_MINUTE
    diff = micros_between(ntz_literal(first_run), ts)
    return F.when(diff <= 0, F.lit(0).cast("bigint")).otherwise(((diff + (step - 1)) / F.lit(step)).cast("bigint"))


def run_time_of(k: Column | str, first_run: _dt.datetime, step_minutes: int = SLOT_MINUTES) -> Column:
    return ntz_literal(first_run) + F.make_dt_interval(F.lit(0), F.lit(0), (col_of(k) * step_minutes).cast("int"))
