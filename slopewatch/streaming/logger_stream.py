"""Logger ingest over landings arriving as a stream, with per-device high-water marks.

Each micro-batch of landings is parsed, and rows newer than their device's mark
are appended to the readings store that batch jobs write as well. The store
keeps the marks and the names of ingested landings, per device and never as one
global watermark, so a batch neither reads the stored readings nor parses what a
job has ingested. A retried batch replaces its own rows, so nothing is appended
twice. Bad lines of each batch are quarantined beside the stream's state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.plans.logger import accepted_rows, fresh_landings
from slopewatch.plans.readings_store import READING_COLUMNS, ReadingsStore
from slopewatch.session import materialize, path_exists, removes_intermediates, scratch_path
from slopewatch.sources import logger_csv
from slopewatch.sources.tables import read_table, table_path
from slopewatch.streaming.gnss_stream import table_stream

LANDING_SCHEMA = "file_name string, fetched_at timestamp_ntz, body string"


class LoggerIngestStream:
    """One streaming ingest: its own folders under ``state_root``, and the readings store it appends to.

    ``base_readings`` are rows stored elsewhere, which count as ingested. The
    store is ``readings_out`` or, without one, a folder of the state.
    """

    def __init__(self, state_root: str, base_readings: DataFrame, manifest: DataFrame, readings_out: str | None = None):
        self.root = state_root.rstrip("/")
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/checkpoint"
        self.base = base_readings.select(*READING_COLUMNS)
        self.manifest = manifest
        self.store = ReadingsStore(base_readings.sparkSession, readings_out or f"{self.root}/readings")
        self.writer = self._writer(base_readings.sparkSession)

    def _writer(self, spark: SparkSession) -> str:
        """The name under which this stream writes to the store, the same after every restart."""
        path = f"{self.root}/writer"
        if not path_exists(spark, path):
            spark.createDataFrame([(f"stream-{uuid.uuid4().hex}",)], "name string").coalesce(1).write.parquet(path)
            writer = spark.read.parquet(path).first().name
            # what is stored elsewhere sets the first marks
            self.store.note_marks(self.base.groupBy("device_id").agg(F.max("ts").alias("ts")), writer, "base")
        return spark.read.parquet(path).first().name

    @removes_intermediates
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.ingest(batch, batch_id)

    def ingest(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append what is new in a batch of landings, and return it."""
        files, landings = fresh_landings(batch, self.manifest, self.store.landings(self.writer, batch_id))
        lines = materialize(logger_csv.parsed_lines(files, self.manifest), "logger-lines")
        marks = materialize(self.store.newest(self.writer, batch_id), "logger-marks")
        # the marks stand in for the stored rows: ingest only needs each device's newest time
        accepted = accepted_rows(logger_csv.good_rows(lines), marks)
        logger_csv.bad_lines(lines).write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
        return self.store.append(accepted, landings, self.writer, batch_id)

    def appended_rows(self, spark: SparkSession) -> DataFrame:
        """All rows that this stream has appended."""
        if not path_exists(spark, f"{self.store.path}/writer={self.writer}"):
            return spark.createDataFrame([], self.base.schema)
        return self.store.written_by(self.writer)


def run_stream(
    spark: SparkSession, path: str, state: LoggerIngestStream, max_files_per_trigger: int | None = None,
    clock: DataFrame | None = None,
) -> DataFrame:
    """Process every landing file now available at ``path``; return all appended rows.

    ``clock`` is a stream with a column ``tick``, a time. Ticks pass through the
    batches as landings of no file: they add no readings, but say how late it is.
    """
    landings = table_stream(spark, LANDING_SCHEMA, path, max_files_per_trigger)
    if clock is not None:
        none = F.lit(None).cast("string")
        landings = landings.unionByName(clock.select(none.alias("file_name"), F.col("tick").alias("fetched_at"), none.alias("body")))
    query = (
        landings.writeStream.foreachBatch(state.process_batch)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.appended_rows(spark)


@removes_intermediates
def stream_ingest(spark: SparkSession, root: str, state_root: str | None = None, readings_out: str | None = None) -> DataFrame:
    """Rows appended by streaming the landed logger files of ``root`` into the readings store ``readings_out``."""
    state = LoggerIngestStream(
        state_root or scratch_path(spark, "logger-ingest-stream"),
        read_table(spark, root, "logger_readings"),
        read_table(spark, root, "logger_manifest"),
        readings_out,
    )
    return run_stream(spark, table_path(root, "logger_files"), state)
