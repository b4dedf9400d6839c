"""GNSS latest summary maintained over positions arriving as a stream.

State lives in tables under one folder, not in the streaming state store:

- ``positions``: every position received, partitioned by day and batch id.
  A batch writes with dynamic partition overwrite, so a retried batch replaces
  only its own partitions instead of adding them twice.
- ``days``: the daily-extremes table (each device-day's newest and oldest
  position). Each batch merges its own daily extremes into the previous
  version and writes a new version; it holds one row per device-day.
- ``summary``: one summary version per batch. Devices the batch touched are
  recomputed; the others carry over.

A touched device's summary needs its daily extremes and at most two whole
days of positions (the lookback's target day and the previous data day), so
a batch reads those day partitions only; its work does not grow with the
length of the stored history. Late rows are handled exactly, because they
update their day's extremes and are read with their day. The checkpoint
records which input files each batch consumed, so a restart resumes without
loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.plans.gnss import daily_extremes, latest_summary, merge_daily_extremes, positions_of, summary_from_days
from slopewatch.session import scratch_path
from slopewatch.sources.tables import table_path

POSITION_SCHEMA = "device_id string, ts timestamp_ntz, e double, n double, h double"


def _batch_dirs(spark: SparkSession, base: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


class GnssSummaryStream:
    """State folders of one streaming summary under ``state_root``."""

    def __init__(self, state_root: str):
        self.root = state_root.rstrip("/")
        self.positions = f"{self.root}/positions"
        self.days = f"{self.root}/days"
        self.summary = f"{self.root}/summary"
        self.checkpoint = f"{self.root}/checkpoint"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = positions_of(batch).withColumn("day", F.to_date("ts")).withColumn("batch_id", F.lit(batch_id))
        if rows.isEmpty():
            return
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_id")
            .parquet(self.positions)
        )
        landed = spark.read.parquet(self.positions).where(F.col("batch_id") == batch_id)
        batch_days = daily_extremes(landed)
        previous_days = [i for i in _batch_dirs(spark, self.days) if i < batch_id]
        if previous_days:
            state = spark.read.parquet(f"{self.days}/batch_id={previous_days[-1]}")
            batch_days = merge_daily_extremes(state.unionByName(batch_days))
        batch_days.write.mode("overwrite").parquet(f"{self.days}/batch_id={batch_id}")
        days = spark.read.parquet(f"{self.days}/batch_id={batch_id}")

        touched = landed.select("device_id").distinct()
        store = spark.read.parquet(self.positions).where(F.col("batch_id") <= batch_id)

        def read_days(needed: DataFrame) -> DataFrame:
            # literal days let the scan skip all other partitions; there are at most as many as calendar days
            days_read = [r.day for r in needed.select("day").distinct().collect()]
            return store.where(F.col("day").isin(days_read)).join(needed, ["device_id", "day"], "left_semi")

        fresh = summary_from_days(days.join(touched, "device_id", "left_semi"), read_days)
        previous_ids = [i for i in _batch_dirs(spark, self.summary) if i < batch_id]
        if previous_ids:
            previous = spark.read.parquet(f"{self.summary}/batch_id={previous_ids[-1]}")
            fresh = previous.join(touched, "device_id", "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(f"{self.summary}/batch_id={batch_id}")

    def latest(self, spark: SparkSession) -> DataFrame | None:
        ids = _batch_dirs(spark, self.summary)
        return spark.read.parquet(f"{self.summary}/batch_id={ids[-1]}") if ids else None


def table_stream(spark: SparkSession, schema: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of part files, or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark takes a plain path to be a folder, and a pattern for either; this one matches only the path itself
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_stream(spark: SparkSession, path: str, state_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every position file now available at ``path``; return the summary."""
    state = GnssSummaryStream(state_root)
    stream = table_stream(spark, POSITION_SCHEMA, path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(state.process_batch)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = state.latest(spark)
    if result is None:
        return latest_summary(spark.createDataFrame([], POSITION_SCHEMA))
    return result


def stream_latest_summary(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """The GNSS latest summary built by streaming the positions table of ``root``."""
    state_root = state_root or scratch_path(spark, "gnss-summary-stream")
    out = run_stream(spark, table_path(root, "gnss_positions"), state_root)
    return out.select(*[F.col(c) for c in out.columns])
