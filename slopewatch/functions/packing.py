"""Text forms of result rows: packed values and provenance remarks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slopewatch.functions.timefmt import parse_slot_text, source_time_text

# Feed labels written at the start of each remark.
FEED_GNSS = "Geostar"
FEED_LOGGER = "FTP"
FEED_TELEMETRY = "procal"

# Remark layout: "[<feed>]設備編號：<device> 來源時間：<time>" (device number, source time).
REMARK_DEVICE_LABEL = "設備編號："
REMARK_TIME_LABEL = " 來源時間："
REMARK_PATTERN = r"^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$"


def fmt3(x: Column) -> Column:
    """A double rounded to at most 3 decimals, as text (exact binary rounding, half even)."""
    return F.call_function("format_number", x, F.lit("0.0##"))


def num_text(x: Column) -> Column:
    """Plain text of a decimal or integer measure."""
    return x.cast("string")


def pack_fields(fields: list[Column]) -> Column:
    """Join measures with single spaces; any NULL field makes the whole value NULL."""
    any_null = F.lit(False)
    for f in fields:
        any_null = any_null | f.isNull()
    return F.when(~any_null, F.concat_ws(" ", *fields))


def provenance_remark(feed: str, device: Column, source_ts: Column) -> Column:
    return F.concat(
        F.lit(f"[{feed}]{REMARK_DEVICE_LABEL}"), device, F.lit(REMARK_TIME_LABEL), source_time_text(source_ts)
    )


def remark_feed(remark: Column) -> Column:
    """Text between a leading '[' and the first ']'; NULL when the remark does not start that way."""
    return F.when(remark.rlike(r"^\[[^\]]*\]"), F.regexp_extract(remark, r"^\[([^\]]*)\]", 1))


def parse_remark(remark: Column) -> Column:
    """Struct(feed, device_id, source_ts) of a well-formed remark, else NULL."""
    time_text = F.regexp_extract(remark, REMARK_PATTERN, 3)
    ts = parse_slot_text(time_text)
    return F.when(
        remark.rlike(REMARK_PATTERN) & ts.isNotNull(),
        F.struct(
            F.regexp_extract(remark, REMARK_PATTERN, 1).alias("feed"),
            F.regexp_extract(remark, REMARK_PATTERN, 2).alias("device_id"),
            ts.alias("source_ts"),
        ),
    )


def is_empty_value(value: Column) -> Column:
    return value.isNull() | (value == F.lit(""))
