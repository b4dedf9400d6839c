"""Ten-minute extension and tilt results from logger files arriving as a stream.

Every micro-batch first goes through the logger ingest. Its landings then
decide which slots to write: from the latest slot of the batches before, which
this batch may change, to the latest slot of its own. The rows of those slots
are written to a folder named by the batch id and, where a results store is
named, upserted into it. A retried batch writes the same rows again, so none is
lost or repeated.

A slot needs each device's newest reading and the one 24 hours before it. The
readings from which the next batch can need either are kept as a small table,
about a day of them for each device, so no batch reads the stored readings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.functions.timefmt import SLOT_MINUTES, hours_ago, next_slot, ntz_literal
from slopewatch.operators.ranking import pick_first_by
from slopewatch.plans import jobs
from slopewatch.plans.feed_rows import REPLAY_COLUMNS, SLOT_KEY
from slopewatch.plans.logger import LAG_HOURS, known_from, slot_rows
from slopewatch.plans.readings_store import READING_COLUMNS
from slopewatch.session import materialize, removes_intermediates, scratch_path
from slopewatch.sources.tables import read_table, table_path
from slopewatch.streaming.gnss_stream import _batch_dirs
from slopewatch.streaming.logger_stream import LoggerIngestStream, run_stream

RESULT_SCHEMA = (
    "site_id string, station_id string, sensor_id string, slot timestamp_ntz, value string, source_ts timestamp_ntz"
)
STEP = _dt.timedelta(minutes=SLOT_MINUTES)


class LoggerResultsStream(LoggerIngestStream):
    """A logger ingest that also keeps the result rows of every slot under ``state_root``.

    With ``results_out``, the rows are upserted into that results store, which
    starts from ``results`` where it does not exist yet.
    """

    def __init__(self, state_root: str, base_readings: DataFrame, manifest: DataFrame, config: DataFrame,
                 results: DataFrame | None = None, results_out: str | None = None, readings_out: str | None = None):
        super().__init__(state_root, base_readings, manifest, readings_out)
        self.slots = f"{self.root}/slots"
        self.spans = f"{self.root}/spans"
        self.recent = f"{self.root}/recent"
        self.config = config
        self.results, self.results_out = results, results_out

    def span(self, batch: DataFrame, batch_id: int) -> tuple[_dt.datetime, int] | None:
        """First slot and number of slots that this batch writes; None if nothing has landed.

        Slots before the latest one of earlier batches are final: what lands
        late for them counts from that latest slot on.
        """
        spark = batch.sparkSession
        slot = next_slot("fetched_at")
        first, last = batch.agg(F.min(slot), F.max(slot)).first()
        before = [i for i in _batch_dirs(spark, self.spans) if i < batch_id]
        if before:
            reached = spark.read.parquet(f"{self.spans}/batch_id={before[-1]}").first().last
            first, last = reached or first, max(filter(None, (reached, last)), default=None)
        spark.createDataFrame([(last,)], "last timestamp_ntz").coalesce(1).write.mode("overwrite").parquet(
            f"{self.spans}/batch_id={batch_id}"
        )
        return None if first is None else (first, (last - first) // STEP + 1)

    def recent_readings(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The readings known before a batch that slots may still need; ``landed`` marks those of this stream."""
        before = [i for i in _batch_dirs(spark, self.recent) if i < batch_id]
        if before:
            return spark.read.parquet(f"{self.recent}/batch_id={before[-1]}")
        return self.base.withColumn("landed", F.lit(False))

    def keep_recent(self, known: DataFrame, last_slot: _dt.datetime, batch_id: int) -> None:
        """Keep the readings that slots from ``last_slot`` on can need: the newest one known by then, and a day before it."""
        newest = (
            known.where(known_from(F.col("landed")) <= ntz_literal(last_slot))
            .groupBy(F.col("device_id").alias("device"))
            .agg(F.max("ts").alias("newest"))
        )
        needed = F.col("newest").isNull() | (F.col("ts") >= hours_ago("newest", LAG_HOURS))
        kept = known.join(newest, F.col("device_id") == F.col("device"), "left").where(needed)
        kept.select(*READING_COLUMNS, "landed").write.mode("overwrite").parquet(f"{self.recent}/batch_id={batch_id}")

    @removes_intermediates
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        accepted = self.ingest(batch, batch_id)
        spark = batch.sparkSession
        span = self.span(batch, batch_id)
        if span is None:
            return
        first, count = span
        known = self.recent_readings(spark, batch_id)
        known = materialize(known.unionByName(accepted.withColumn("landed", F.lit(True))), "logger-known")
        path = f"{self.slots}/batch_id={batch_id}"
        rows = slot_rows(self.config, known.where("not landed"), known.where("landed"), first, count)
        rows.write.mode("overwrite").parquet(path)
        self.keep_recent(known, first + (count - 1) * STEP, batch_id)
        if self.results_out:
            written = [first + i * STEP for i in range(count)]
            jobs.upsert_into_store(self.results, spark.read.parquet(path).withColumn("_order", F.lit(1)), written, self.results_out)

    def slot_results(self, spark: SparkSession) -> DataFrame:
        """One row per sensor and slot, from the latest batch that wrote the slot."""
        if not _batch_dirs(spark, self.slots):
            return spark.createDataFrame([], RESULT_SCHEMA)
        rows = spark.read.parquet(self.slots)
        return pick_first_by(rows.select(*REPLAY_COLUMNS, "batch_id"), SLOT_KEY, [-F.col("batch_id")], REPLAY_COLUMNS[len(SLOT_KEY):])


@removes_intermediates
def stream_results(
    spark: SparkSession, root: str, state_root: str | None = None, results_out: str | None = None,
    readings_out: str | None = None, clock: DataFrame | None = None,
) -> DataFrame:
    """Result rows of every slot, from streaming the landed logger files of ``root``.

    With a ``clock``, a stream with a column ``tick``, slots are also written up
    to its latest time, although nothing may have landed for them.
    """
    readings, manifest, config, results = [
        read_table(spark, root, name) for name in ("logger_readings", "logger_manifest", "sensor_config", "results")
    ]
    state_root = state_root or scratch_path(spark, "logger-results-stream")
    state = LoggerResultsStream(state_root, readings, manifest, config, results, results_out, readings_out)
    run_stream(spark, table_path(root, "logger_files"), state, clock=clock)
    return state.slot_results(spark)
