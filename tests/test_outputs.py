"""Where rows go: sensors with several devices, result stores, streamed tables, written files, camera links."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slopewatch.plans import cameras, jobs, logger
from slopewatch.sources.files import write_files
from slopewatch.streaming import gnss_stream, logger_stream
from tests.conftest import data_dir

CONFIG = "site_id string, station_id string, sensor_id string, device_id string, sensor_type string, kind string, observation_num string"
READINGS = (
    "device_id string, ts timestamp_ntz, ch1 decimal(18,5), ch2 decimal(18,5), ch3 decimal(18,5), ch4 decimal(18,5),"
    " file_name string, fetched_at string"
)


def test_a_sensor_uses_the_device_that_has_readings(spark):
    config = spark.createDataFrame(
        [("1", "a", "s", "d1", "BiTiltMeter", "TM", "6"), ("1", "a", "s", "d2", "ExtensoMeter", "EM", "3"),
         ("1", "a", "t", "d1", "ExtensoMeter", "EM", "3")], CONFIG)
    readings = spark.createDataFrame([("d2", dt.datetime(2025, 3, 1, 0, 0), 1, 2, 3, 4, "f", "x")], "device_id string, ts timestamp_ntz, ch1 int, ch2 int, ch3 int, ch4 int, file_name string, fetched_at string")
    readings = readings.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in READINGS.replace("(18,5)", "(18;5)").replace(", ", ",").split(",") if "decimal" not in f], *[F.col(f"ch{i}").cast("decimal(18,5)") for i in range(1, 5)])
    got = logger.results_rows(config, readings, dt.datetime(2025, 3, 1, 0, 3)).collect()
    assert [(r.sensor_id, r.kind) for r in got] == [("s", "EM")]
    replay = logger.results_replay(config, readings, dt.datetime(2025, 3, 1, 0, 3), 2).collect()
    assert [r.sensor_id for r in replay] == ["s", "s"]


def test_runs_never_hide_stored_results(spark, scratch_dir):
    root = data_dir("sf0.001")
    stored = spark.read.parquet(f"{root}/results.parquet")
    plain = f"{scratch_dir}/plain"
    stored.write.parquet(plain)
    with pytest.raises(ValueError, match="slot_date"):
        jobs.telemetry_job(spark, root, results_out=plain)
    assert spark.read.parquet(plain).count() == stored.count()
    store = f"{scratch_dir}/store"
    keys = ["site_id", "station_id", "sensor_id", "slot"]
    for _ in range(2):
        jobs.telemetry_job(spark, root, results_out=store).collect()
        now = spark.read.parquet(store)
        missing = stored.alias("a").join(now.alias("b"), [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "left_anti")
        assert missing.count() == 0


def test_bad_lines_are_quarantined_once(spark, scratch_dir):
    root, path = data_dir("odd"), f"{scratch_dir}/quarantine"
    for _ in range(2):
        jobs.logger_job(spark, root, quarantine_out=path)
        assert spark.read.parquet(path).count() == logger.q_bad_lines(spark, root).count() > 0


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_a_file_or_a_folder(spark, scratch_dir, files):
    source = data_dir("sf0.001")
    root = scratch_dir if files > 1 else source
    for name in ("gnss_positions", "logger_files", "logger_manifest", "logger_readings") if files > 1 else ():
        spark.read.parquet(f"{source}/{name}.parquet").repartition(files).write.parquet(f"{root}/{name}.parquet")
    summary = gnss_stream.stream_latest_summary(spark, root)
    assert summary.count() == spark.read.parquet(f"{source}/gnss_positions.parquet").select("device_id").distinct().count()
    assert logger_stream.stream_ingest(spark, root).count() == logger.q_new_readings(spark, source).count() > 0


def test_files_are_written_below_their_root(spark, scratch_dir):
    rows = spark.createDataFrame([("a/b.txt", "é"), ("c.txt", "x")], "name string, body string")
    for root in (f"{scratch_dir}/plain", f"file://{scratch_dir}/uri"):
        for _ in range(2):
            write_files(rows, root, "name", "body")
        folder = root.removeprefix("file://")
        assert sorted(os.listdir(folder)) == ["a", "c.txt"] and os.listdir(f"{folder}/a") == ["b.txt"]
        with open(f"{folder}/a/b.txt", encoding="utf-8") as f:
            assert f.read() == "é"
    with pytest.raises(ValueError):
        write_files(rows, "nosuch://host/x", "name", "body")
    for name in ("../out.txt", "/tmp/out.txt", "a/../../out.txt", ".."):
        with pytest.raises(Exception, match="not a path below"):
            write_files(spark.createDataFrame([(name, "x")], "name string, body string"), f"{scratch_dir}/plain", "name", "body")


@pytest.mark.parametrize(
    ("html", "links"),
    [
        ('<a data-href="wrong.jpg" href="right.jpg">', ["right.jpg"]),
        ("<script>var s = '<!--';</script><a href=a.jpg>x</a><!-- <script> --><a href='b.jpg'>", ["a.jpg", "b.jpg"]),
        ('<a title="a > b href=no.jpg" href="c.jpg">', ["c.jpg"]),
        ('<a\n class=x HREF = "a&amp;b.jpg">', ["a&amp;b.jpg"]),
        ("<abbr href=x.jpg><a name=n><!-- <a href=y.jpg>", []),
    ],
)
def test_camera_links(spark, html, links):
    pages = spark.createDataFrame([("c", "f", "http://h/d/", html)], "camera_id string, folder string, url string, html string")
    got = cameras.all_image_links(pages).orderBy("pos").collect()
    assert [r.href for r in got] == links
    assert [r.image_url for r in got] == [f"http://h/d/{h.replace('&amp;', '&')}" for h in links]
