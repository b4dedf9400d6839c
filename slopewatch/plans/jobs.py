"""Whole feed runs: compute one run's result rows, upsert them into results, append readings.

A run has one ``run_time`` and so one slot for every row it writes. The
upsert keeps a stored row's attributes and replaces only value, fetch time
and remark, so rerunning inside a slot changes those three columns and adds
no rows. Writes go to Parquet tables: readings are appended, and results are
rewritten only in the slot-date partitions the run touches.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.functions.timefmt import next_slot_py, ntz_literal
from slopewatch.plans import gnss, logger, telemetry
from slopewatch.plans.feed_rows import DEFAULT_RUN_TIME, RESULT_COLUMNS
from slopewatch.plans.readings_store import READING_COLUMNS, ReadingsStore, is_store
from slopewatch.plans.results import require_slot_dates, upsert_compact, write_results
from slopewatch.session import materialize, path_exists, removes_intermediates
from slopewatch.sources import logger_csv
from slopewatch.sources.tables import read_table, table_path

# Order in which the feeds apply their rows when they share a key: the last one's value wins.
FEED_ORDER = ("gnss", "logger", "telemetry")
# Within one source (stored rows, or one feed), rows apply in fetch order, then by value and remark.
FETCH_ORDER = ("fetched_at", "value", "remark")


def _on_slot_dates(existing: DataFrame, slots: list[_dt.datetime]) -> DataFrame:
    """Restrict a results table to the slot dates of ``slots``; a store written by
    ``write_results`` is partitioned by ``slot_date``, so its other dates are never read."""
    if "slot_date" not in existing.columns:
        return existing
    return existing.where(F.col("slot_date").isin(*[F.lit(d) for d in sorted({s.date() for s in slots})]))


def apply_upserts(existing: DataFrame, batch: DataFrame, slots: list[_dt.datetime], order_col: str = "_order") -> DataFrame:
    """The batch's keys as they stand after upserting ``batch`` (in ``order_col`` order) into ``existing``.

    ``slots`` are the slots the batch writes (one per run), so the stored rows
    they can touch are found with a filter the Parquet scan applies, and the
    batch plan is read once. Stored rows sort before the batch; per key the
    first row supplies the attributes and the last row value, fetch time,
    remark and ``source_ts``; rows of one source apply in fetch order. A key is
    kept when its last row came from the batch, which is exactly when the batch
    wrote it.
    """
    stored = (
        _on_slot_dates(existing, slots)
        .where(F.col("slot").isin(*[ntz_literal(s) for s in slots]))
        .select(*RESULT_COLUMNS)
        .withColumn(order_col, F.lit(-1))
        .withColumn("source_ts", F.lit(None).cast("timestamp_ntz"))
    )
    rows = stored.unionByName(batch.select(*RESULT_COLUMNS, order_col, "source_ts"))
    merged = upsert_compact(rows, [order_col, *FETCH_ORDER], carry=["source_ts", order_col])
    return merged.where(F.col(order_col) >= 0).select(*RESULT_COLUMNS, "source_ts")


def merged_partitions(existing: DataFrame, batch_rows: DataFrame, slots: list[_dt.datetime] | None) -> DataFrame:
    """All stored rows of the slot dates a batch touches (every row when ``slots`` is None),
    with the batch upserted into them."""
    if slots is None:
        touched = existing.select(*RESULT_COLUMNS)
    else:
        days = sorted({s.date() for s in slots})
        touched = _on_slot_dates(existing, slots).where(F.to_date("slot").isin(*[F.lit(d) for d in days])).select(
            *RESULT_COLUMNS
        )
    rows = touched.withColumn("_order", F.lit(-1)).unionByName(batch_rows.select(*RESULT_COLUMNS, "_order"))
    return upsert_compact(rows, ["_order", *FETCH_ORDER]).select(*RESULT_COLUMNS)


def stored_results(spark: SparkSession, root: str, results_out: str | None) -> DataFrame:
    """The results a run upserts into: the store at ``results_out`` once it exists, else the folder's table."""
    if results_out and path_exists(spark, results_out):
        return spark.read.parquet(results_out)
    return read_table(spark, root, "results")


def upsert_into_store(existing: DataFrame, batch: DataFrame, slots: list[_dt.datetime], path: str) -> DataFrame:
    """Upsert a batch (with its ``_order``) into the results store at ``path``; return the dates it rewrote.

    The touched slot dates are merged, landed under the checkpoint folder and
    then written over their partitions. A store that does not exist yet is
    created from all of ``existing``; one without ``slot_date`` partitions is
    refused.
    """
    spark = batch.sparkSession
    started = path_exists(spark, path)
    if started:
        existing = spark.read.parquet(path)
        require_slot_dates(existing, path)
    merged = materialize(merged_partitions(existing, batch, slots if started else None), "results-merged")
    write_results(merged, path)
    return merged


def _finish(existing: DataFrame, batch: DataFrame, run_time: _dt.datetime, results_out: str | None) -> DataFrame:
    """Upsert one run's batch and return the batch's keys as they stand afterwards."""
    slots = [next_slot_py(run_time)]
    if not results_out:
        return apply_upserts(existing, batch, slots)
    batch = materialize(batch, "feed-batch")
    # re-applying the batch to the merged rows is a no-op that yields the batch keys with source_ts
    return apply_upserts(upsert_into_store(existing, batch, slots, results_out), batch, slots)


@removes_intermediates
def gnss_job(spark: SparkSession, root: str, run_time: _dt.datetime = DEFAULT_RUN_TIME, results_out: str | None = None) -> DataFrame:
    """GNSS positions to one packed row per enabled GNSS sensor, upserted into results."""
    batch = gnss.results_rows(read_table(spark, root, "sensor_config"), read_table(spark, root, "gnss_positions"), run_time)
    batch = batch.withColumn("_order", F.lit(0))
    return _finish(stored_results(spark, root, results_out), batch, run_time, results_out)


def _ingest(
    spark: SparkSession, root: str, readings_out: str | None = None, quarantine_out: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Ingest the landed files of ``root``; return the readings stored before and the accepted rows.

    With a readings store at ``readings_out``, only landings that no job or
    stream has ingested into it are parsed, and the accepted rows are appended.
    Its rows count as stored, as do those of the folder's own table. A plain
    table at ``readings_out`` is appended to as well, but every landing is parsed.
    """
    files, manifest, stored = logger.tables(spark, root)
    stored = stored.select(*READING_COLUMNS)
    store = ReadingsStore(spark, readings_out) if readings_out and is_store(spark, readings_out) else None
    marks, landings = stored, None
    if store:
        files, landings = logger.fresh_landings(files, manifest, store.landings())
        marks = stored.select("device_id", "ts").unionByName(store.newest())
        if path_exists(spark, store.path):
            stored = stored.unionByName(store.readings())
    elif readings_out and readings_out.rstrip("/") != table_path(root, "logger_readings").rstrip("/"):
        marks = stored = stored.unionByName(spark.read.parquet(readings_out).select(*READING_COLUMNS))
    # the parsed lines feed the marks, the final filter and the quarantine
    lines = materialize(logger_csv.parsed_lines(files, manifest), "logger-lines")
    accepted = materialize(logger.accepted_rows(logger_csv.good_rows(lines), marks), "logger-accepted")
    if quarantine_out:
        bad = logger_csv.bad_lines(lines)
        if path_exists(spark, quarantine_out):  # each line is kept once, however often its landing is read
            bad = bad.join(spark.read.parquet(quarantine_out), [*logger_csv.LANDING, "line_no"], "left_anti")
        bad.write.mode("append").parquet(quarantine_out)
    if store:
        store.append(accepted, landings, "jobs", uuid.uuid4().hex)
    elif readings_out:
        logger.append_readings(accepted, readings_out)
    return stored, accepted


@removes_intermediates
def logger_job(
    spark: SparkSession, root: str, run_time: _dt.datetime = DEFAULT_RUN_TIME,
    readings_out: str | None = None, results_out: str | None = None, quarantine_out: str | None = None,
) -> DataFrame:
    """Landed CSV files to new stored readings, then extension and tilt rows upserted into results."""
    readings = logger.stored_after_ingest(*_ingest(spark, root, readings_out, quarantine_out))
    batch = logger.results_rows(read_table(spark, root, "sensor_config"), readings, run_time).withColumn("_order", F.lit(1))
    return _finish(stored_results(spark, root, results_out), batch, run_time, results_out)


@removes_intermediates
def telemetry_job(spark: SparkSession, root: str, run_time: _dt.datetime = DEFAULT_RUN_TIME, results_out: str | None = None) -> DataFrame:
    """Snapshot and history to extension, tilt and groundwater rows upserted into results."""
    batch = telemetry.results_rows(
        read_table(spark, root, "sensor_config"),
        read_table(spark, root, "telemetry_current"),
        read_table(spark, root, "telemetry_history"),
        run_time,
    ).withColumn("_order", F.lit(2))
    return _finish(stored_results(spark, root, results_out), batch, run_time, results_out)


def all_feeds_batch(spark: SparkSession, root: str, run_time: _dt.datetime = DEFAULT_RUN_TIME,
                    logger_inputs: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """One run of the three feeds as one batch, ordered GNSS, logger, telemetry.

    ``logger_inputs`` is (stored readings, accepted rows) when ingest already ran.
    """
    config = read_table(spark, root, "sensor_config")
    stored, accepted = logger_inputs or _ingest(spark, root)
    g = gnss.results_rows(config, read_table(spark, root, "gnss_positions"), run_time).withColumn("_order", F.lit(0))
    lg = logger.results_rows(config, logger.stored_after_ingest(stored, accepted), run_time).withColumn("_order", F.lit(1))
    t = telemetry.results_rows(
        config, read_table(spark, root, "telemetry_current"), read_table(spark, root, "telemetry_history"), run_time
    ).withColumn("_order", F.lit(2))
    return g.unionByName(lg).unionByName(t)


@removes_intermediates
def all_feeds_run(
    spark: SparkSession, root: str, run_time: _dt.datetime = DEFAULT_RUN_TIME,
    readings_out: str | None = None, results_out: str | None = None,
) -> DataFrame:
    """One ten-minute run of all three feeds; keys written by several feeds take the last feed's value."""
    batch = all_feeds_batch(spark, root, run_time, _ingest(spark, root, readings_out))
    out = _finish(stored_results(spark, root, results_out), batch, run_time, results_out)
    return out.select(*RESULT_COLUMNS)
