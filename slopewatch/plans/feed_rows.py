"""Shared shape of the ten-minute result rows every feed writes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewatch.functions.packing import provenance_remark
from slopewatch.functions.timefmt import fetch_text, next_slot, ntz_literal, run_time_of, slot_text
from slopewatch.operators.ranking import pick_first_by

KEY = ["site_id", "station_id", "sensor_id"]
SLOT_KEY = [*KEY, "slot"]
REPLAY_COLUMNS = [*SLOT_KEY, "value", "source_ts"]
RESULT_COLUMNS = [
    "site_id", "station_id", "sensor_id", "sensor_type", "kind", "slot", "slot_text", "fetched_at",
    "observation_num", "sensor_status", "value", "remark", "cgi_data",
]
# Run time the feeds use when none is given: the first run of 31 March 2025.
DEFAULT_RUN_TIME = _dt.datetime(2025, 3, 31, 0, 3, 20)


# In this order they decide which of several config rows of a sensor counts.
SENSOR_COLUMNS = ["device_id", "kind", "sensor_type", "observation_num"]


def one_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` of config rows, or of such rows joined to measures: that of the smallest device.

    A key may be configured under several devices of which only some have
    data, so a feed joins its measures first and picks afterwards.
    """
    order = [part for c in SENSOR_COLUMNS for part in (F.col(c).isNull(), F.col(c))]
    return pick_first_by(rows, keys, order)


def distinct_keys(config: DataFrame) -> DataFrame:
    """One config row per sensor key; a key configured twice keeps its smallest device."""
    return one_per_key(config.select(*KEY, *SENSOR_COLUMNS), KEY)


def result_rows(joined: DataFrame, value: Column, feed: str, source_ts: Column, run_time: _dt.datetime | Column) -> DataFrame:
    """Result rows of one run, or of each row's own run, from config keys joined to their measures."""
    r = run_time if isinstance(run_time, Column) else ntz_literal(run_time)
    return joined.select(
        "site_id",
        "station_id",
        "sensor_id",
        "sensor_type",
        "kind",
        next_slot(r).alias("slot"),
        slot_text(next_slot(r)).alias("slot_text"),
        fetch_text(r).alias("fetched_at"),
        "observation_num",
        F.lit("0").alias("sensor_status"),
        value.alias("value"),
        provenance_remark(feed, F.col("device_id"), source_ts).alias("remark"),
        F.lit("").alias("cgi_data"),
        source_ts.alias("source_ts"),
    )


def run_grid(keys: DataFrame, first_run: _dt.datetime, runs: int) -> DataFrame:
    """Every key repeated for every run of the span (generated per key, no join)."""
    grid = keys.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(runs - 1).cast("bigint"))).alias("run_k"))
    return grid.withColumn("run_time", run_time_of("run_k", first_run))
