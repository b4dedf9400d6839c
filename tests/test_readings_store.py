"""The readings store that jobs and streams share: what is ingested once stays so, whoever runs next."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slopewatch.plans import jobs, logger
from slopewatch.plans.feed_rows import SLOT_KEY
from slopewatch.session import checkpoint_root
from slopewatch.sources.tables import read_table
from slopewatch.streaming import logger_results, logger_stream
from tests.conftest import data_dir

TABLES = ("logger_manifest", "logger_readings", "sensor_config", "results")


@pytest.fixture()
def later_folder(spark, scratch_dir):
    """The tables of a folder some time later: every ingested file has another body, and one file has landed anew.

    The bodies are made up: each has a reading far in the future, which would be accepted if it were parsed.
    """
    root, later = data_dir("sf0.001"), f"{scratch_dir}/later"
    for name in TABLES:
        read_table(spark, root, name).write.parquet(f"{later}/{name}.parquet")
    files = read_table(spark, root, "logger_files")
    future = "\n" * 17 + "2031/01/01 00:00:00,1,1,2,3,4\n"
    listed = files.join(read_table(spark, root, "logger_manifest").select("file_name"), "file_name", "left_semi")
    fresh = listed.groupBy().agg(F.min("file_name").alias("file_name"), (F.max("fetched_at") + F.expr("interval 10 minutes")).alias("fetched_at"))
    rows = files.select("file_name", "fetched_at").unionByName(fresh).withColumn("body", F.lit(future))
    rows.write.parquet(f"{later}/logger_files.parquet")
    return later, fresh.first().file_name


def left_over(spark) -> set[str]:
    root = checkpoint_root(spark).removeprefix("file:")
    return {n for n in os.listdir(root) if n.startswith(("logger-", "feed-", "results-"))} if os.path.isdir(root) else set()


def test_each_landing_is_parsed_once(spark, scratch_dir, later_folder):
    root, (later, fresh) = data_dir("sf0.001"), later_folder
    before = left_over(spark)
    store, bad, results = (f"{scratch_dir}/{n}" for n in ("readings", "bad", "results"))
    jobs.logger_job(spark, root, readings_out=store, results_out=results, quarantine_out=bad)
    first, lines = spark.read.parquet(store).count(), spark.read.parquet(bad).count()
    assert first == logger.q_new_readings(spark, root).count() > 0
    after = left_over(spark)
    jobs.logger_job(spark, later, readings_out=store, results_out=results, quarantine_out=bad)
    added = spark.read.parquet(store).where("ts > '2030-01-01'").collect()
    assert [r.file_name for r in added] == [fresh]
    assert (spark.read.parquet(store).count(), spark.read.parquet(bad).count()) == (first + 1, lines)
    # only the query above, which returns its rows without a job, may leave a table behind
    assert left_over(spark) == after and len(after - before) <= 1


def test_jobs_and_streams_see_each_others_readings(spark, scratch_dir, later_folder):
    root, (later, fresh) = data_dir("sf0.001"), later_folder
    store, state = f"{scratch_dir}/readings", f"{scratch_dir}/state"
    streamed = logger_stream.stream_ingest(spark, root, state, store).count()
    jobs.logger_job(spark, root, readings_out=store)
    assert spark.read.parquet(store).count() == streamed > 0
    jobs.logger_job(spark, later, readings_out=store)
    # a restarted stream finds all landings ingested, and a new stream as well
    assert logger_stream.stream_ingest(spark, root, state, store).count() == streamed
    assert logger_stream.stream_ingest(spark, later, f"{scratch_dir}/other", store).count() == 0
    assert spark.read.parquet(store).count() == streamed + 1


def test_clock_writes_slots_in_which_nothing_landed(spark, scratch_dir):
    root = data_dir("sf0.001")
    plain = logger_results.stream_results(spark, root, f"{scratch_dir}/plain")
    last = plain.agg(F.max("slot")).first()[0]
    tick = last + dt.timedelta(minutes=25)
    spark.createDataFrame([(tick,)], "tick timestamp_ntz").coalesce(1).write.parquet(f"{scratch_dir}/ticks")
    clock = spark.readStream.schema("tick timestamp_ntz").parquet(f"{scratch_dir}/ticks")
    timed = logger_results.stream_results(spark, root, f"{scratch_dir}/timed", clock=clock)
    assert timed.where(F.col("slot") <= last).exceptAll(plain).count() == 0
    later = timed.where(F.col("slot") > last)
    at_last = plain.where(F.col("slot") == last)
    assert sorted(r.slot for r in later.select("slot").distinct().collect()) == [last + i * logger_results.STEP for i in (1, 2, 3)]
    assert later.count() == 3 * at_last.count() > 0
    keys = [k for k in SLOT_KEY if k != "slot"]
    newest = later.where(F.col("slot") == last + logger_results.STEP * 3).select(*keys, "value", "source_ts")
    known = at_last.select(*keys, "value", "source_ts")
    # a reading with a time after the last landing may show up; all others are carried on
    assert newest.exceptAll(known).where(F.col("source_ts") < last).count() == 0
