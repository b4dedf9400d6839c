"""Reports whose sensors take their value from the first of three layers that has them.

Stored results of the newest slot come before live telemetry, and both before
what the current report already says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.functions.timefmt import ntz_literal, slot_text
from slopewatch.plans import reports, telemetry
from slopewatch.plans.feed_rows import DEFAULT_RUN_TIME
from slopewatch.plans.results import global_latest_slot_rows
from slopewatch.session import materialize
from slopewatch.sources import xml_reports
from slopewatch.sources.tables import read_table


def layered_rows(
    report_files: DataFrame, results: DataFrame, current: DataFrame, history: DataFrame, run_time: _dt.datetime
) -> DataFrame:
    """Every sensor element of the current reports with its value, its time and the layer they come from."""
    fetched = F.struct(F.col("fetched_at").isNotNull(), "fetched_at", F.col("value").isNotNull(), "value")
    stored = global_latest_slot_rows(results).groupBy(F.col("sensor_id").alias("_stored_id")).agg(
        F.max_by(F.struct("value"), fetched).alias("_stored")
    )
    live = telemetry.legacy_values(current, history).select(
        F.col("sensor_name").alias("_live_id"), F.struct("value").alias("_live")
    )
    joined = (
        reports.template_sensors(report_files)
        .join(live, F.col("sensor_id") == F.col("_live_id"), "left")
        .join(stored, F.col("sensor_id") == F.col("_stored_id"), "left")
    )
    found = F.coalesce("_stored", "_live")
    layer = F.when(F.col("_stored").isNotNull(), "results").when(F.col("_live").isNotNull(), "telemetry")
    return joined.select(
        "team_path", *reports.POS, "sensor_id",
        F.when(found.isNotNull(), slot_text(ntz_literal(run_time))).otherwise(F.col("time")).alias("time"),
        F.when(found.isNotNull(), found["value"]).otherwise(F.col("value")).alias("value"),
        F.coalesce(layer, F.lit("template")).alias("layer"),
    )


def run(
    report_files: DataFrame, results: DataFrame, current: DataFrame, history: DataFrame, run_time: _dt.datetime,
    out_root: str, results_out: str,
) -> DataFrame:
    """Write the layered reports and their archive copies under ``out_root``, then import them into the results store.

    Returns one row: how many report sensors were inserted into the store and how many skipped.
    """
    rows = layered_rows(report_files, results, current, history, run_time).where("layer != 'template'")
    written = materialize(reports.patched_documents(report_files, rows, run_time), "layered-reports")
    xml_reports.write_documents(written, out_root)
    return reports.run_legacy_import(written.where("path = out_path").select("path", "xml"), results, results_out)


def q_rows(spark: SparkSession, root: str) -> DataFrame:
    names = ("report_files", "results", "telemetry_current", "telemetry_history")
    return layered_rows(*[read_table(spark, root, name) for name in names], DEFAULT_RUN_TIME)
