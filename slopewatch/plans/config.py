"""Checks of the sensor configuration against the feeds' source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.functions.packing import FEED_GNSS, FEED_LOGGER, FEED_TELEMETRY
from slopewatch.plans.feed_rows import KEY
from slopewatch.plans.gnss import GNSS_TYPE
from slopewatch.plans.logger import LOGGER_KINDS
from slopewatch.sources.tables import read_table


def shared_sensors(config: DataFrame) -> DataFrame:
    """Sensor keys configured under more than one (feed, device) pair."""
    agg = config.groupBy(*KEY).agg(
        F.count_distinct(F.struct("source", "device_id")).alias("_pairs"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set("device_id")).alias("devices"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.where(F.col("_pairs") > 1).select(*KEY, "sources", "devices", "rows")


def device_coverage(config: DataFrame, positions: DataFrame, readings: DataFrame, current: DataFrame) -> DataFrame:
    """Per distinct config row: whether its device has data in its feed's table, and the newest time."""
    newest = (
        positions.groupBy("device_id").agg(F.max("ts").alias("newest_ts")).withColumn("source", F.lit(FEED_GNSS))
        .unionByName(
            readings.groupBy("device_id").agg(F.max("ts").alias("newest_ts")).withColumn("source", F.lit(FEED_LOGGER))
        )
        .unionByName(
            current.groupBy("device_id").agg(F.max("ts").alias("newest_ts")).withColumn("source", F.lit(FEED_TELEMETRY))
        )
        .withColumn("_has", F.lit(True))
    )
    rows = config.distinct()
    joined = rows.join(newest, ["source", "device_id"], "left")
    src = F.col("source")
    selected = (
        F.when(src == FEED_GNSS, (F.col("enabled") == "Y") & (F.col("sensor_type") == GNSS_TYPE))
        .when(src == FEED_LOGGER, F.col("kind").isin(*LOGGER_KINDS))
        .when(src == FEED_TELEMETRY, F.lit(True))
        .otherwise(F.lit(False))
    )
    return joined.select(
        *KEY, "device_id", "source", "enabled", "sensor_type", "kind",
        F.coalesce("_has", F.lit(False)).alias("has_data"),
        "newest_ts",
        F.coalesce(selected, F.lit(False)).alias("selected"),
    )


def q_shared_sensors(spark: SparkSession, root: str) -> DataFrame:
    return shared_sensors(read_table(spark, root, "sensor_config"))


def q_device_coverage(spark: SparkSession, root: str) -> DataFrame:
    return device_coverage(
        read_table(spark, root, "sensor_config"),
        read_table(spark, root, "gnss_positions"),
        read_table(spark, root, "logger_readings"),
        read_table(spark, root, "telemetry_current"),
    )
