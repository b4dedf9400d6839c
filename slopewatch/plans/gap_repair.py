"""Filling the result rows that no feed stored during an outage, with what the feeds would have written then."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.functions.packing import FEED_GNSS, FEED_LOGGER, FEED_TELEMETRY
from slopewatch.functions.timefmt import SLOT_MINUTES, next_slot_py
from slopewatch.operators.replay import DEFAULT_FIRST_RUN, DEFAULT_RUNS
from slopewatch.plans import gnss, jobs, logger, telemetry
from slopewatch.plans.feed_rows import REPLAY_COLUMNS, SLOT_KEY
from slopewatch.plans.results import append_results, on_grid, upsert_compact
from slopewatch.session import materialize
from slopewatch.sources.tables import read_table


def replayed_rows(spark: SparkSession, root: str, first_run: _dt.datetime, runs: int) -> DataFrame:
    """What the three feeds would have written in every run; a key of several feeds takes the last feed's value."""
    config, positions, readings, current, history, upper = [
        read_table(spark, root, name)
        for name in ("sensor_config", "gnss_positions", "logger_readings", "telemetry_current", "telemetry_history",
                     "telemetry_history_upper")
    ]
    feeds = {
        FEED_GNSS: gnss.replay_rows(config, positions, first_run, runs),
        FEED_LOGGER: logger.replay_rows(config, readings, first_run, runs),
        FEED_TELEMETRY: telemetry.replay_rows(config, current, history, upper, first_run, runs),
    }
    first, *others = [
        rows.withColumns({"feed": F.lit(feed), "_order": F.lit(i)}) for i, (feed, rows) in enumerate(feeds.items())
    ]
    for rows in others:
        first = first.unionByName(rows)
    return upsert_compact(first, ["_order"], carry=["source_ts", "feed"]).drop("versions")


def missing_rows(
    spark: SparkSession, root: str, results: DataFrame, first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS
) -> DataFrame:
    """Replayed rows whose key ``results`` does not hold, between its earliest and latest ten-minute slot.

    Only the runs of the given span that write such a slot are replayed. A
    stored row counts whatever its value, and NULL equals NULL in keys.
    """
    first, last = results.where(on_grid(F.col("slot"))).agg(F.min("slot"), F.max("slot")).first()
    step, first_slot = _dt.timedelta(minutes=SLOT_MINUTES), next_slot_py(first_run)
    start = 0 if first is None else max(0, (first - first_slot) // step)
    end = 0 if last is None else min(runs, (last - first_slot) // step + 1)
    replayed = replayed_rows(spark, root, first_run + start * step, max(1, end - start))
    if end <= start:
        return replayed.limit(0)
    same = [replayed[k].eqNullSafe(results[k]) for k in SLOT_KEY]
    return replayed.join(results, same, "left_anti")


def run(spark: SparkSession, root: str, results_out: str) -> DataFrame:
    """Append the missing rows to the results store at ``results_out`` and return them.

    All runs between the store's earliest and latest ten-minute slot are replayed.
    """
    results = jobs.stored_results(spark, root, results_out)
    first, last = results.where(on_grid(F.col("slot"))).agg(F.min("slot"), F.max("slot")).first()
    span = {}
    if first is not None:
        lead = next_slot_py(DEFAULT_FIRST_RUN) - DEFAULT_FIRST_RUN
        span = {"first_run": first - lead, "runs": (last - first) // _dt.timedelta(minutes=SLOT_MINUTES) + 1}
    missing = materialize(missing_rows(spark, root, results, **span), "missing-results")
    append_results(results, missing, results_out)
    return missing


def q_missing_rows(spark: SparkSession, root: str) -> DataFrame:
    return missing_rows(spark, root, read_table(spark, root, "results")).select(*REPLAY_COLUMNS, "feed")
