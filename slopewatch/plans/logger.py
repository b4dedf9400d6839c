"""Logger feed: landed CSV files to stored readings, then tilt and extension results.

Ingest keeps a per-device high-water mark. Landings are taken in fetch order,
and a row is stored only if it is newer than everything stored for its device
before its landing. Because every accepted row is newer than all earlier ones,
the mark before a landing is the larger of the stored maximum and the running
maximum of earlier landings' newest times. That is a window over per-landing
aggregates, so the whole backlog is ingested in one pass rather than one
landing at a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewatch.functions.packing import FEED_LOGGER, num_text, pack_fields
from slopewatch.functions.timefmt import SLOT_MINUTES, fetch_text, hours_ago, next_slot, ntz_literal, run_index_from
from slopewatch.operators.ranking import pick_first_by
from slopewatch.operators.replay import DEFAULT_FIRST_RUN, DEFAULT_RUNS, carry_forward
from slopewatch.plans import feed_rows
from slopewatch.plans.readings_store import LANDING_KEY, READING_COLUMNS
from slopewatch.session import materialize
from slopewatch.sources import logger_csv
from slopewatch.sources.tables import read_table

CH = "decimal(18,5)"
LAG_HOURS = 24
LOGGER_KINDS = ("TM", "EM")


# ---- ingest -----------------------------------------------------------------------------


def csv_parse(files: DataFrame, manifest: DataFrame) -> DataFrame:
    return logger_csv.good_rows(logger_csv.parsed_lines(files, manifest))


def accepted_rows(good: DataFrame, stored: DataFrame) -> DataFrame:
    """Good parsed rows newer than their device's mark at their landing (see the module notes)."""
    per_landing = good.groupBy("device_id", "file_name", "fetched_at").agg(F.max("ts").alias("_landing_max"))
    earlier = (
        Window.partitionBy("device_id")
        .orderBy("fetched_at", "file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_max = stored.groupBy("device_id").agg(F.max("ts").alias("_stored_max"))
    marks = (
        per_landing.withColumn("_prior_max", F.max("_landing_max").over(earlier))
        .join(stored_max, "device_id", "left")
        .select("device_id", "file_name", "fetched_at", F.greatest("_stored_max", "_prior_max").alias("_mark"))
    )
    # rows above the mark are above every stored time, so none is stored already
    accepted = good.join(marks, ["device_id", "file_name", "fetched_at"]).where(
        F.col("_mark").isNull() | (F.col("ts") > F.col("_mark"))
    )
    return accepted.select(
        "device_id", "ts", "ch1", "ch2", "ch3", "ch4", "file_name", fetch_text("fetched_at").alias("fetched_at")
    )


def new_readings(files: DataFrame, manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Parsed rows that ingest appends: newer than their device's mark at their landing.

    The bodies are parsed once and landed as a table, since the marks and the
    final filter both read the parsed rows.
    """
    good = materialize(csv_parse(files, manifest), "logger-parsed")
    return accepted_rows(good, stored)


def fresh_landings(files: DataFrame, manifest: DataFrame, ingested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The listed landings that are not in ``ingested``: with their bodies, and by name only.

    Names and times are compared before any body is read. The scan of the
    bodies then skips all parts of the table outside the times of the fresh
    ones, and everything when none is fresh. A landing counts as fresh again if
    its file is listed for another device.
    """
    listed = files.select("file_name", "fetched_at").join(manifest.select("file_name", "device_id"), "file_name")
    names = materialize(listed.join(ingested, LANDING_KEY, "left_anti"), "logger-landings")
    first, last = names.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    if first is None:
        return files.where(F.lit(False)), names
    within = files.where(F.col("fetched_at").between(ntz_literal(first), ntz_literal(last)))
    return within.join(names, ["file_name", "fetched_at"], "left_semi"), names


def append_readings(accepted: DataFrame, readings_path: str) -> None:
    """Append accepted rows to a plain table of readings; stored rows are never rewritten."""
    accepted.select(*READING_COLUMNS).write.mode("append").parquet(readings_path)


def stored_after_ingest(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    return stored.select(*READING_COLUMNS).unionByName(accepted.select(*READING_COLUMNS))


# ---- measures over stored readings ------------------------------------------------------


def reduce_readings(readings: DataFrame) -> DataFrame:
    """One row per (device, time): smallest fetch time text, then smallest file name."""
    order = [F.col("fetched_at").isNull(), F.col("fetched_at"), F.col("file_name").isNull(), F.col("file_name")]
    return pick_first_by(readings.select(*READING_COLUMNS), ["device_id", "ts"], order, ["ch1", "ch2", "ch3", "ch4"])


def change_history(readings: DataFrame) -> DataFrame:
    """Every reduced reading with ch1 and ch3 of the reading exactly 24 hours earlier."""
    reduced = reduce_readings(readings)
    prev = reduced.select(
        "device_id",
        (F.col("ts") + F.make_dt_interval(F.lit(0), F.lit(LAG_HOURS))).alias("ts"),
        F.col("ch1").alias("prev_ch1"),
        F.col("ch3").alias("prev_ch3"),
        F.lit(True).alias("matched"),
    )
    j = reduced.join(prev, ["device_id", "ts"], "left")
    return j.select(
        "device_id", "ts", "ch1", "ch2", "ch3", "ch4", "prev_ch1", "prev_ch3",
        F.coalesce("matched", F.lit(False)).alias("matched"),
        (F.col("ch1") - F.col("prev_ch1")).cast(CH).alias("d1"),
        (F.col("ch3") - F.col("prev_ch3")).cast(CH).alias("d3"),
    )


def newest_with_lag(readings: DataFrame) -> DataFrame:
    """Per device: the newest reduced reading and the reading exactly 24 hours before it.

    Only two times per device matter, so the newest time is found with a
    partial aggregate first and only the stored rows at those two times are
    reduced; the readings table is never shuffled whole.
    """
    return readings_at(readings.groupBy("device_id").agg(F.max("ts").alias("ts")), readings)


def readings_at(times: DataFrame, readings: DataFrame) -> DataFrame:
    """The reduced reading at each (device, time) of ``times`` and the one exactly 24 hours before it.

    Other columns of ``times`` are kept.
    """
    wanted = times.select("device_id", "ts").unionByName(times.select("device_id", hours_ago("ts", LAG_HOURS).alias("ts")))
    reduced = reduce_readings(readings.join(wanted, ["device_id", "ts"], "left_semi"))
    current = reduced.join(times, ["device_id", "ts"])
    prev = reduced.select(
        "device_id", F.col("ts").alias("_pts"), F.col("ch1").alias("p1"), F.col("ch3").alias("p3"),
        F.lit(True).alias("matched"),
    )
    j = current.withColumn("_pts", hours_ago("ts", LAG_HOURS)).join(prev, ["device_id", "_pts"], "left")
    extra = [c for c in times.columns if c not in ("device_id", "ts")]
    return j.select(
        "device_id", "ts", "ch1", "ch3", "p1", "p3", F.coalesce("matched", F.lit(False)).alias("matched"), *extra
    )


def extension_measure(df: DataFrame) -> DataFrame:
    """v, p, change on ch1; without an exact lag row p = v."""
    v = F.col("ch1")
    p = F.when(F.col("matched"), F.col("p1")).otherwise(v)
    return df.select("*", v.alias("v"), p.alias("p")).withColumn("change", (F.col("v") - F.col("p")).cast(CH))


def tilt_measure(df: DataFrame) -> DataFrame:
    """x = ch1, y = ch3, their exact-lag values (0 without a lag row) and unscaled changes."""
    zero = F.lit(0).cast(CH)
    out = df.select(
        "*",
        F.col("ch1").alias("x"),
        F.col("ch3").alias("y"),
        F.when(F.col("matched"), F.col("p1")).otherwise(zero).alias("px"),
        F.when(F.col("matched"), F.col("p3")).otherwise(zero).alias("py"),
    )
    return out.withColumn("dx", (F.col("x") - F.col("px")).cast(CH)).withColumn(
        "dy", (F.col("y") - F.col("py")).cast(CH)
    )


def extension_latest(readings: DataFrame) -> DataFrame:
    return extension_measure(newest_with_lag(readings)).select("device_id", "ts", "v", "p", "change", "matched")


def tilt_latest(readings: DataFrame) -> DataFrame:
    return tilt_measure(newest_with_lag(readings)).select(
        "device_id", "ts", "x", "y", "px", "py", "dx", "dy", "matched"
    )


def stored_repeats(readings: DataFrame) -> DataFrame:
    """Stored (device, time) pairs held by several rows, with how many channel variants."""
    per_key = readings.groupBy("device_id", "ts").agg(
        F.count(F.lit(1)).alias("copies"), F.min("fetched_at").alias("first_fetched")
    )
    variants = (
        readings.select("device_id", "ts", "ch1", "ch2", "ch3", "ch4")
        .distinct()
        .groupBy("device_id", "ts")
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    return (
        per_key.where(F.col("copies") > 1)
        .join(variants, ["device_id", "ts"])
        .select("device_id", "ts", "copies", "variants", "first_fetched")
    )


def replay_slots(readings: DataFrame, first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS) -> DataFrame:
    """For every run, each device's newest stored reading and its exact 24-hour lag values."""
    history = change_history(readings)
    carried = carry_forward(history, ["device_id"], "ts", (), first_run, runs)
    return carried.select(
        "device_id", "slot", F.col("ts").alias("source_ts"), "ch1", "ch3", "prev_ch1", "prev_ch3"
    )


def _kind_value() -> F.Column:
    em = extension_measure_fields()
    tm = tilt_measure_fields()
    return F.when(F.col("kind") == "EM", pack_fields(em)).when(F.col("kind") == "TM", pack_fields(tm))


def extension_measure_fields() -> list:
    v = F.col("ch1")
    p = F.when(F.col("matched"), F.col("p1")).otherwise(v)
    return [num_text(v), num_text(p), num_text((v - p).cast(CH))]


def tilt_measure_fields() -> list:
    zero = F.lit(0).cast(CH)
    x, y = F.col("ch1"), F.col("ch3")
    px = F.when(F.col("matched"), F.col("p1")).otherwise(zero)
    py = F.when(F.col("matched"), F.col("p3")).otherwise(zero)
    return [num_text(x), num_text(y), num_text(px), num_text(py), num_text((x - px).cast(CH)), num_text((y - py).cast(CH))]


def select_logger_sensors(config: DataFrame) -> DataFrame:
    """Config rows the logger feed writes: kind exactly TM or EM; feed and enable flag are ignored."""
    return config.where(F.col("kind").isin(*LOGGER_KINDS))


def results_rows(config: DataFrame, readings: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """The logger feed's result rows for one run, from readings after ingest."""
    measures = newest_with_lag(readings)
    sensors = select_logger_sensors(config).select(*feed_rows.KEY, *feed_rows.SENSOR_COLUMNS)
    joined = feed_rows.one_per_key(sensors.join(measures, "device_id"), feed_rows.KEY)
    return feed_rows.result_rows(joined, _kind_value(), FEED_LOGGER, F.col("ts"), run_time)


def replay_rows(
    config: DataFrame, readings: DataFrame, first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS
) -> DataFrame:
    """The logger feed's result rows for every run of the span from stored readings."""
    history = change_history(readings).select(
        "device_id", "ts", "ch1", "ch3", F.col("prev_ch1").alias("p1"), F.col("prev_ch3").alias("p3"), "matched"
    )
    return _rows_per_run(config, carry_forward(history, ["device_id"], "ts", (), first_run, runs))


def _rows_per_run(config: DataFrame, carried: DataFrame) -> DataFrame:
    """Result rows from each device's reading at each run."""
    sensors = select_logger_sensors(config).select(*feed_rows.KEY, *feed_rows.SENSOR_COLUMNS)
    joined = feed_rows.one_per_key(sensors.join(carried, "device_id"), feed_rows.SLOT_KEY)
    return feed_rows.result_rows(joined, _kind_value(), FEED_LOGGER, F.col("ts"), F.col("run_time"))


def known_from(landed: F.Column) -> F.Column:
    """The first slot for which a reading is known: after its time and, if it ``landed`` later, after its landing."""
    seen = next_slot("ts")
    return F.when(landed, F.greatest(seen, next_slot(F.col("fetched_at").cast("timestamp_ntz")))).otherwise(seen)


def slot_rows(config: DataFrame, stored: DataFrame, accepted: DataFrame, first_slot: _dt.datetime, slots: int) -> DataFrame:
    """Result rows of ``slots`` ten-minute slots, each from the readings known before it.

    Stored readings are known from their own time on, accepted ones from their
    landing if that is later. An accepted reading is newer than all of its
    device that were known before, so the newest known one is carried until the
    next appears.
    """
    first_run = first_slot - _dt.timedelta(minutes=SLOT_MINUTES)  # the run that writes the first slot
    known = stored.select("device_id", "ts", known_from(F.lit(False)).alias("_slot")).unionByName(
        accepted.select("device_id", "ts", known_from(F.lit(True)).alias("_slot"))
    )
    run_k = run_index_from("_slot", first_slot)
    newest = known.where(run_k < slots).groupBy("device_id", run_k.alias("run_k")).agg(F.max("ts").alias("ts"))
    rows = readings_at(newest, stored_after_ingest(stored, accepted))
    return _rows_per_run(config, carry_forward(rows, ["device_id"], "ts", (), first_run, slots))


def results_replay(
    config: DataFrame, readings: DataFrame, first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS
) -> DataFrame:
    """Value and source time of the rows of ``replay_rows``."""
    return replay_rows(config, readings, first_run, runs).select(*feed_rows.REPLAY_COLUMNS)


def file_inventory(files: DataFrame, manifest: DataFrame, stored: DataFrame) -> DataFrame:
    """Per landing: how its lines split into kept, blank, bad, duplicate, good and accepted."""
    counts = logger_csv.landing_counts(files).select("file_name", "fetched_at", "lines", "kept")
    blanks = (
        logger_csv.landing_lines(files)
        .where(F.col("raw") == "")
        .groupBy("file_name", "fetched_at")
        .agg(F.count(F.lit(1)).alias("blank"))
    )
    parsed = materialize(logger_csv.parsed_lines(files, manifest), "logger-lines")
    per_line = parsed.groupBy("file_name", "fetched_at").agg(
        F.count_if(F.col("ts").isNull()).alias("bad"),
        F.count_if(F.col("ts").isNotNull() & (F.col("line_no") != F.col("winner_line_no"))).alias("duplicate"),
        F.count_if(F.col("ts").isNotNull() & (F.col("line_no") == F.col("winner_line_no"))).alias("good"),
        F.min(F.when(F.col("ts").isNotNull(), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("ts").isNotNull(), F.col("ts"))).alias("last_ts"),
    )
    accepted = (
        accepted_rows(logger_csv.good_rows(parsed), stored)
        .groupBy("file_name", "fetched_at")
        .agg(F.count(F.lit(1)).alias("accepted"))
        .withColumnRenamed("fetched_at", "_fetched_text")
    )
    listed = manifest.select("file_name").distinct().withColumn("listed", F.lit(True))
    out = (
        counts.join(listed, "file_name", "left")
        .join(blanks, ["file_name", "fetched_at"], "left")
        .join(per_line, ["file_name", "fetched_at"], "left")
        .withColumn("_fetched_text", fetch_text("fetched_at"))
        .join(accepted, ["file_name", "_fetched_text"], "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name",
        "fetched_at",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "lines",
        "kept",
        F.coalesce("blank", zero).alias("blank"),
        F.coalesce("bad", zero).alias("bad"),
        F.coalesce("duplicate", zero).alias("duplicate"),
        F.coalesce("good", zero).alias("good"),
        F.coalesce("accepted", zero).alias("accepted"),
        "first_ts",
        "last_ts",
    )


# ---- entry points over a table folder -------------------------------------------------------


def tables(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "logger_files"),
        read_table(spark, root, "logger_manifest"),
        read_table(spark, root, "logger_readings"),
    )


def q_csv_parse(spark: SparkSession, root: str) -> DataFrame:
    files, manifest, _ = tables(spark, root)
    return csv_parse(files, manifest)


def q_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    files, manifest, _ = tables(spark, root)
    return logger_csv.bad_lines(logger_csv.parsed_lines(files, manifest))


def q_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    files, manifest, _ = tables(spark, root)
    return logger_csv.duplicate_lines(logger_csv.parsed_lines(files, manifest))


def q_new_readings(spark: SparkSession, root: str) -> DataFrame:
    return new_readings(*tables(spark, root))


def q_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return file_inventory(*tables(spark, root))


def q_extension_latest(spark: SparkSession, root: str) -> DataFrame:
    return extension_latest(read_table(spark, root, "logger_readings"))


def q_tilt_latest(spark: SparkSession, root: str) -> DataFrame:
    return tilt_latest(read_table(spark, root, "logger_readings"))


def q_change_history(spark: SparkSession, root: str) -> DataFrame:
    return change_history(read_table(spark, root, "logger_readings")).select(
        "device_id", "ts", "ch1", "ch3", "prev_ch1", "prev_ch3", "d1", "d3"
    )


def q_stored_repeats(spark: SparkSession, root: str) -> DataFrame:
    return stored_repeats(read_table(spark, root, "logger_readings"))


def q_replay_slots(spark: SparkSession, root: str) -> DataFrame:
    return replay_slots(read_table(spark, root, "logger_readings"))


def q_results_replay(spark: SparkSession, root: str) -> DataFrame:
    return results_replay(read_table(spark, root, "sensor_config"), read_table(spark, root, "logger_readings"))
