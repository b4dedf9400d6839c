"""Analytics and maintenance over the stored ten-minute results table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewatch.functions.packing import is_empty_value, parse_remark, remark_feed
from slopewatch.functions.timefmt import SLOT_MINUTES, epoch_micros, ntz_literal, whole_minutes_between
from slopewatch.operators.ranking import pick_first_by
from slopewatch.plans.feed_rows import DEFAULT_RUN_TIME, KEY, RESULT_COLUMNS, SLOT_KEY
from slopewatch.session import materialize, path_exists
from slopewatch.sources.tables import read_table

# Sensor types the legacy report and the archive backfill read: GNSS, tilt, extension.
REPORTED_TYPES = ("GPSForecast3db", "BiTiltMeter", "ExtensoMeter")
ATTRIBUTE_COLUMNS = ["sensor_type", "kind", "slot_text", "observation_num", "sensor_status", "cgi_data"]
UPDATE_COLUMNS = ["value", "fetched_at", "remark"]


def on_grid(slot: F.Column) -> F.Column:
    """True when a slot lies on a ten-minute boundary with zero seconds."""
    return F.pmod(epoch_micros(slot), F.lit(SLOT_MINUTES * 60_000_000)) == 0


def latest_per_sensor(results: DataFrame) -> DataFrame:
    """Newest row per sensor id: greatest slot (NULLs last), fetch time, then smallest site and station.

    ``row_number() == 1`` is planned with a partial group limit before the
    shuffle, so a sensor with many rows forwards one candidate per task.
    """
    order = Window.partitionBy("sensor_id").orderBy(
        F.col("slot").desc_nulls_last(),
        F.col("fetched_at").desc_nulls_last(),
        F.col("site_id").asc_nulls_last(),
        F.col("station_id").asc_nulls_last(),
    )
    return (
        results.where(F.col("sensor_id").isNotNull())
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .select(
            "sensor_id", "site_id", "station_id", "sensor_type", "kind", "slot", "slot_text", "fetched_at",
            "observation_num", "sensor_status", "value", "remark", "cgi_data",
        )
    )


def _order_parts(cols: list[str]) -> list[F.Column]:
    parts = []
    for c in cols:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return parts


def upsert_compact(rows: DataFrame, order_cols: list[str] | None = None, carry: list[str] | None = None) -> DataFrame:
    """Apply rows as upserts in order: per key, first row's attributes, last row's value, fetch time, remark.

    Keys compare NULL equal to NULL. The default order is fetch time text, then
    value, then remark (binary, NULL first). Both picks are partial aggregates.
    ``carry`` names extra columns taken from the last row, appended after ``versions``.
    """
    carry = list(carry or [])
    order = F.struct(*_order_parts(order_cols or ["fetched_at", "value", "remark"]))
    agg = rows.groupBy(*SLOT_KEY).agg(
        F.min_by(F.struct(*ATTRIBUTE_COLUMNS), order).alias("_first"),
        F.max_by(F.struct(*UPDATE_COLUMNS, *carry), order).alias("_last"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(
        *SLOT_KEY,
        *[F.col(f"_first.{c}").alias(c) for c in ["sensor_type", "kind", "slot_text"]],
        F.col("_last.fetched_at").alias("fetched_at"),
        *[F.col(f"_first.{c}").alias(c) for c in ["observation_num", "sensor_status"]],
        F.col("_last.value").alias("value"),
        F.col("_last.remark").alias("remark"),
        F.col("_first.cgi_data").alias("cgi_data"),
        "versions",
        *[F.col(f"_last.{c}").alias(c) for c in carry],
    )


def insert_ignore_compact(rows: DataFrame) -> DataFrame:
    """Legacy insert-ignore: per key the first row in fetch order wins whole; later rows are skipped."""
    order = F.struct(*_order_parts(["fetched_at", "value", "remark"]))
    rest = [c for c in RESULT_COLUMNS if c not in SLOT_KEY]
    agg = rows.groupBy(*SLOT_KEY).agg(
        F.min_by(F.struct(*rest), order).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select(*SLOT_KEY, *[F.col(f"_first.{c}").alias(c) for c in rest], (F.col("_n") - 1).alias("skipped"))


def write_results(merged: DataFrame, path: str) -> None:
    """Write a results table partitioned by slot date, replacing only the dates present."""
    (
        merged.withColumn("slot_date", F.to_date("slot"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slot_date")
        .parquet(path)
    )


def require_slot_dates(store: DataFrame, path: str) -> None:
    """Refuse an existing results table without ``slot_date`` partitions."""
    if "slot_date" not in store.columns:
        raise ValueError(
            f"{path} is not partitioned by slot_date, so a run cannot replace single dates in it. "
            "Name a folder that does not exist yet: it starts with all rows of the results table."
        )


def append_results(existing: DataFrame, new: DataFrame, path: str) -> None:
    """Append rows with new keys to the results store at ``path``; stored rows are not rewritten.

    ``existing`` is that store. Where there is none yet, it is first written from ``existing``.
    """
    if path_exists(existing.sparkSession, path):
        require_slot_dates(existing, path)
    else:
        write_results(existing.select(*RESULT_COLUMNS), path)
    rows = new.select(*RESULT_COLUMNS, F.to_date("slot").alias("slot_date"))
    rows.write.mode("append").partitionBy("slot_date").parquet(path)


def run_compact(results: DataFrame, path: str) -> None:
    """Write ``results`` as a store at ``path`` in which each key occurs once.

    ``path`` may be the store that ``results`` reads: the rows are landed first.
    """
    if path_exists(results.sparkSession, path):
        require_slot_dates(results, path)
    write_results(materialize(upsert_compact(results).drop("versions"), "results-compacted"), path)


def daily_counts(results: DataFrame) -> DataFrame:
    """Per sensor and day: rows, distinct slots, empty values, off-grid slots and repeated keys."""
    per_slot = (
        results.where(F.col("slot").isNotNull())
        .groupBy(*KEY, "slot")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_empty_value(F.col("value"))).alias("n_empty"))
    )
    return per_slot.groupBy(*KEY, F.to_date("slot").alias("day")).agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("slots"),
        F.sum("n_empty").alias("empty"),
        F.sum(F.when(~on_grid(F.col("slot")), F.col("n")).otherwise(0)).cast("bigint").alias("off_grid"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )


def feed_mix(results: DataFrame) -> DataFrame:
    """Per stored slot and feed: rows, distinct sensors and empty values."""
    return results.groupBy("slot", remark_feed(F.col("remark")).alias("feed")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.count_if(is_empty_value(F.col("value"))).alias("empty"),
    )


def slot_gaps(results: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """Ten-minute slots missing between each sensor's first and last on-grid slot."""
    slots = results.where(F.col("slot").isNotNull() & on_grid(F.col("slot"))).select(*KEY, "slot").distinct()
    nxt = F.lead("slot").over(Window.partitionBy(*KEY).orderBy("slot"))
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    gaps = slots.withColumn("_next", nxt).where(F.col("_next") > F.col("slot") + step)
    return gaps.select(
        *KEY, F.explode(F.sequence(F.col("slot") + step, F.col("_next") - step, step)).alias("missing_slot")
    )


_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def unpacked_values(results: DataFrame) -> DataFrame:
    """Packed values split into numbers and checked against the declared observation count."""
    pieces = F.split(F.col("value"), " ", -1)
    fields = F.when(
        ~is_empty_value(F.col("value")),
        F.transform(pieces, lambda x: F.when(x.rlike(_NUMBER), x.try_cast("double"))),
    )
    expected = F.when(F.col("observation_num").rlike(r"^[+-]?\d+$"), F.col("observation_num").try_cast("int"))
    out = results.select(*SLOT_KEY, "fetched_at", fields.alias("fields"), expected.alias("expected"))
    valid = (
        F.col("fields").isNotNull()
        & ~F.exists("fields", lambda x: x.isNull())
        & (F.size("fields") == F.col("expected"))
    )
    return out.withColumn("valid", F.coalesce(valid, F.lit(False)))


def source_lag(results: DataFrame) -> DataFrame:
    """Per result row with a well-formed remark: feed, device, source time and lag to the slot."""
    parsed = results.select(*SLOT_KEY, "fetched_at", parse_remark(F.col("remark")).alias("_r")).where(
        F.col("_r").isNotNull()
    )
    return parsed.select(
        *SLOT_KEY, "fetched_at", "_r.feed", "_r.device_id", "_r.source_ts",
        whole_minutes_between(F.col("_r.source_ts"), F.col("slot")).alias("lag_minutes"),
    )


def health_board(results: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """Per sensor: latest result, its source device and time, and its age at the run time."""
    latest = latest_per_sensor(results).withColumn("_r", parse_remark(F.col("remark")))
    return latest.select(
        "sensor_id", "site_id", "station_id", "slot", "value",
        F.col("_r.feed").alias("feed"), F.col("_r.device_id").alias("device_id"), F.col("_r.source_ts").alias("source_ts"),
        whole_minutes_between(F.col("_r.source_ts"), ntz_literal(run_time)).alias("age_minutes"),
        is_empty_value(F.col("value")).alias("empty"),
    )


def global_latest_slot_rows(results: DataFrame) -> DataFrame:
    """Legacy: rows at the table-wide latest slot whose type is GNSS, tilt or extension."""
    latest = results.agg(F.max("slot").alias("_m"))
    # one row, so broadcasting it is bounded
    return (
        results.join(F.broadcast(latest), F.col("slot") == F.col("_m"))
        .where(F.col("sensor_type").isin(*REPORTED_TYPES))
        .select("site_id", "station_id", "sensor_id", "sensor_type", "slot", "fetched_at", "value")
    )


def daily_top_movers(results: DataFrame) -> DataFrame:
    """Per site, day and sensor type, the stored result with the largest 24-hour movement.

    Movement is the planar distance of GNSS sensors, the change of
    extensometers and the larger of both changes of tiltmeters. Values that are
    not exactly the type's numbers are left out. Ties go to the earliest slot,
    then to the smallest station and sensor.
    """
    fields = F.split("value", " ")

    def size(i: int) -> Column:
        return F.abs(F.get(fields, i - 1).try_cast("double"))

    numbers = {"GPSForecast3db": 10, "ExtensoMeter": 3, "BiTiltMeter": 6}
    movement = (
        F.when(F.col("sensor_type") == "GPSForecast3db", F.get(fields, 4).try_cast("double"))
        .when(F.col("sensor_type") == "ExtensoMeter", size(3))
        .otherwise(F.greatest(size(5), size(6)))
    )
    number = r"-?[0-9]+(\.[0-9]+)?"
    usable = F.lit(False)
    for kind, n in numbers.items():
        usable |= (F.col("sensor_type") == kind) & F.col("value").rlike(rf"\A{number}( {number}){{{n - 1}}}\z")
    moved = results.where(usable & F.col("slot").isNotNull()).select(
        "site_id", F.to_date("slot").alias("day"), "sensor_type", "station_id", "sensor_id", "slot", movement.alias("movement")
    )
    ties = [part for c in ("slot", "station_id", "sensor_id") for part in (F.col(c).isNull(), F.col(c))]
    return pick_first_by(
        moved, ["site_id", "day", "sensor_type"], [-F.col("movement"), *ties], ["station_id", "sensor_id", "slot", "movement"]
    )


# ---- entry points over a table folder -------------------------------------------------------


def _results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "results")


def q_daily_top_movers(spark: SparkSession, root: str) -> DataFrame:
    return daily_top_movers(read_table(spark, root, "results"))


def q_health_board(spark: SparkSession, root: str) -> DataFrame:
    return health_board(_results(spark, root), DEFAULT_RUN_TIME)


def q_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return daily_counts(_results(spark, root))


def q_feed_mix(spark: SparkSession, root: str) -> DataFrame:
    return feed_mix(_results(spark, root))


def q_upsert_compact(spark: SparkSession, root: str) -> DataFrame:
    return upsert_compact(_results(spark, root))


def q_insert_ignore_compact(spark: SparkSession, root: str) -> DataFrame:
    return insert_ignore_compact(_results(spark, root))


def q_slot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return slot_gaps(_results(spark, root))


def q_unpacked_values(spark: SparkSession, root: str) -> DataFrame:
    return unpacked_values(_results(spark, root))


def q_source_lag(spark: SparkSession, root: str) -> DataFrame:
    return source_lag(_results(spark, root))


def q_latest_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_sensor(_results(spark, root))


def q_global_latest_slot_rows(spark: SparkSession, root: str) -> DataFrame:
    return global_latest_slot_rows(_results(spark, root))
