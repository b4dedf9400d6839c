"""Logger parsing and ingest, result upserts, XML patching, camera links and streaming restarts."""

from __future__ import annotations

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET
from decimal import Decimal

from pyspark.sql import functions as F

from slopewatch.plans import cameras, logger, results
from slopewatch.plans.jobs import apply_upserts
from slopewatch.streaming import gnss_stream, logger_stream

T = dt.datetime
PREAMBLE = "".join(f"# preamble {i}\n" for i in range(16))
READINGS = ("device_id string, ts timestamp_ntz, ch1 decimal(18,5), ch2 decimal(18,5), ch3 decimal(18,5), "
            "ch4 decimal(18,5), file_name string, fetched_at string")
LANDINGS = "file_name string, fetched_at timestamp_ntz, body string"


def _manifest(spark, *names):
    return spark.createDataFrame([(n, n.split(".")[0], "0", "u") for n in names],
                                 "file_name string, device_id string, machine_id string, url string")


def test_parser_is_small_enough_to_be_compiled(spark, capsys):
    files = spark.createDataFrame([], LANDINGS)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        logger.csv_parse(files, _manifest(spark, "L.csv")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # the JVM only interprets longer methods


def test_each_line_time_is_parsed_once(spark):
    rows = logger.csv_parse(spark.createDataFrame([], LANDINGS), _manifest(spark, "L.csv"))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_high_water_mark_and_idempotent_ingest(spark, scratch_dir):
    one = Decimal(1)
    stored = spark.createDataFrame([("L", T(2024, 1, 1, 10, 0), one, one, one, one, "L.csv", "2024-01-01T10:05:00")], READINGS)
    body = PREAMBLE + "h\n" + "\n".join(
        f"2024/01/01 {t},0,2,2,2,2" for t in ("09:50:00", "10:00:00", "10:20:00", "10:10:00")) + "\n"
    files = spark.createDataFrame([("L.csv", T(2024, 1, 1, 10, 25), body)], LANDINGS)
    man = _manifest(spark, "L.csv")
    accepted = logger.new_readings(files, man, stored)
    assert sorted(r.ts.minute for r in accepted.collect()) == [10, 20]
    assert logger.new_readings(files, man, stored.limit(0)).count() == 4
    path = os.path.join(scratch_dir, "readings")
    stored.write.parquet(path)
    logger.append_readings(accepted, path)
    again = logger.new_readings(files, man, spark.read.parquet(path))
    assert again.count() == 0


def test_later_landing_uses_earlier_landing_marks(spark):
    first = PREAMBLE + "h\n2024/01/01 10:00:00,0,1,1,1,1\n2024/01/01 10:10:00,0,1,1,1,1\n"
    second = PREAMBLE + "h\n2024/01/01 10:05:00,0,1,1,1,1\n2024/01/01 10:20:00,0,1,1,1,1\n"
    files = spark.createDataFrame([("L.csv", T(2024, 1, 1, 11), second), ("L.csv", T(2024, 1, 1, 10, 30), first)], LANDINGS)
    got = sorted(r.ts.minute for r in logger.new_readings(files, _manifest(spark, "L.csv"), spark.createDataFrame([], READINGS)).collect())
    assert got == [0, 10, 20]


def _result_row(value, sensor_type, fetched, order):
    return ("S", "ST", "X1", sensor_type, "EM", T(2024, 1, 2, 0, 10), "2024-01-02 00:10:00", fetched, "3", "0",
            value, f"[FTP]r{value}", "", order)


RESULT_SCHEMA = ("site_id string, station_id string, sensor_id string, sensor_type string, kind string, "
                 "slot timestamp_ntz, slot_text string, fetched_at string, observation_num string, sensor_status string, "
                 "value string, remark string, cgi_data string, _order int")


def test_upsert_changes_only_value_time_and_remark(spark):
    existing = spark.createDataFrame([_result_row("1 2 3", "ExtensoMeter", "2024-01-02T00:03:00", -1)], RESULT_SCHEMA).drop("_order")
    batch = spark.createDataFrame([_result_row("4 5 6", "Other", "2024-01-02T00:04:00", 0)], RESULT_SCHEMA).withColumn(
        "source_ts", F.lit(T(2024, 1, 2, 0, 2))
    )
    slots = [T(2024, 1, 2, 0, 10)]
    after = apply_upserts(existing, batch, slots).collect()
    assert len(after) == 1
    row = after[0]
    assert (row.value, row.fetched_at, row.remark, row.sensor_type) == ("4 5 6", "2024-01-02T00:04:00", "[FTP]r4 5 6", "ExtensoMeter")
    assert row.source_ts == T(2024, 1, 2, 0, 2)
    twice = apply_upserts(existing.unionByName(batch.drop("_order", "source_ts")), batch, slots).collect()
    assert len(twice) == 1 and twice[0].value == "4 5 6"


def test_compaction_is_idempotent(spark):
    rows = spark.createDataFrame(
        [_result_row("a", "T1", "2024-01-02T00:03:00", 0), _result_row("b", "T2", "2024-01-02T00:05:00", 0),
         _result_row(None, "T3", "2024-01-02T00:04:00", 0)], RESULT_SCHEMA).drop("_order")
    once = results.upsert_compact(rows)
    r = once.collect()[0]
    assert (r.sensor_type, r.value, r.versions) == ("T1", "b", 3)
    again = results.upsert_compact(once.drop("versions")).drop("versions")
    assert again.collect() == once.drop("versions").collect()


# invented report document for the test, with an attribute and element the flat schema does not know
TEMPLATE = """<file_attribute file_name="10min_a_ds_data.xml" mteam_id="T1" time="2024-01-02 00:00:00" extra="keep">
  <tenmin_a_ds_data>
    <site_data siteid="007" monitoring_light="Green">
      <factorInfo factors_num="0"/>
      <station stationId="ST1">
        <sensor sensorId="A" sensor_type="ExtensoMeter" observation_num="3" sensor_status="0" time="old">x</sensor>
        <sensor sensorId="B" sensor_type="ExtensoMeter" observation_num="3" sensor_status="0" time="old">y</sensor>
        <sensor sensorId="C" sensor_type="ExtensoMeter" observation_num="3" sensor_status="0" time="old">z</sensor>
        <note>unknown element</note>
      </station>
    </site_data>
  </tenmin_a_ds_data>
</file_attribute>"""


def test_camera_last_link(spark):
    html = ('<html><script>var x="<a href=\'s.jpg\'>";</script><a href="z.jpg">z</a> <a href="b.png">b</a>'
            '<a href="c.JPG">c</a><a href="d.gif">d</a><a href="e.jpg?x=1">e</a><!-- <a href="late.jpg"> --></html>')
    pages = spark.createDataFrame([("C1", "C1", "http://cam.example/a/", html)], "camera_id string, folder string, url string, html string")
    images = spark.createDataFrame([("http://cam.example/a/b.png", bytearray(b"png"))], "url string, content binary")
    got = cameras.latest_images(pages, images).collect()
    assert [(r.image_url, r.stored_name, bytes(r.content)) for r in got] == [("http://cam.example/a/b.png", "C1/C1.png", b"png")]
    links = [(r.pos, r.href, r.is_last) for r in cameras.all_image_links(pages).orderBy("pos").collect()]
    assert links == [(0, "z.jpg", False), (1, "b.png", True)]


def _land(src_dir: str, dest_dir: str, name: str) -> None:
    """Move the one Parquet part file Spark wrote under ``src_dir`` into ``dest_dir`` as ``name``."""
    part = [f for f in os.listdir(src_dir) if f.startswith("part-") and f.endswith(".parquet")][0]
    os.rename(os.path.join(src_dir, part), os.path.join(dest_dir, name))


def test_gnss_stream_restart_equals_batch(spark, scratch_dir):
    import random

    rng = random.Random(3)
    rows = [("d%d" % (i % 3), T(2025, 3, 1) + dt.timedelta(minutes=10 * rng.randrange(0, 600)), float(rng.randrange(5)), 1.0, 2.0)
            for i in range(900)]
    rng.shuffle(rows)
    src = os.path.join(scratch_dir, "src")
    for part in range(6):
        spark.createDataFrame(rows[part::6], gnss_stream.POSITION_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"p{part}"))
    os.makedirs(os.path.join(scratch_dir, "in"))
    state = os.path.join(scratch_dir, "state")
    for part in range(3):
        _land(os.path.join(src, f"p{part}"), os.path.join(scratch_dir, "in"), f"p{part}.parquet")
    gnss_stream.run_stream(spark, os.path.join(scratch_dir, "in"), state, max_files_per_trigger=1)
    for part in range(3, 6):
        _land(os.path.join(src, f"p{part}"), os.path.join(scratch_dir, "in"), f"p{part}.parquet")
    streamed = gnss_stream.run_stream(spark, os.path.join(scratch_dir, "in"), state, max_files_per_trigger=2)
    from slopewatch.plans.gnss import latest_summary

    batch = latest_summary(spark.createDataFrame(rows, gnss_stream.POSITION_SCHEMA))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_logger_stream_restart_equals_batch(spark, scratch_dir):
    landings = []
    for k in range(4):
        body = PREAMBLE + "h\n" + "\n".join(f"2024/01/0{k + 1} {h:02d}:00:00,0,{k},1,1,1" for h in range(0, 24, 6)) + "\n"
        landings.append(("L.csv", T(2024, 1, k + 1, 23), body))
    landings.append(("L.csv", T(2024, 1, 5, 1), PREAMBLE + "h\n2024/01/02 03:00:00,0,9,9,9,9\n"))  # late row, dropped
    stored = spark.createDataFrame([], READINGS)
    man = _manifest(spark, "L.csv")
    folder = os.path.join(scratch_dir, "landings")
    os.makedirs(folder)
    for i, row in enumerate(landings):
        spark.createDataFrame([row], LANDINGS).coalesce(1).write.parquet(os.path.join(scratch_dir, f"tmp{i}"))
    state = logger_stream.LoggerIngestStream(os.path.join(scratch_dir, "state"), stored, man)
    for i in range(2):
        _land(os.path.join(scratch_dir, f"tmp{i}"), folder, f"l{i}.parquet")
    logger_stream.run_stream(spark, folder, state, max_files_per_trigger=1)
    for i in range(2, 5):
        _land(os.path.join(scratch_dir, f"tmp{i}"), folder, f"l{i}.parquet")
    streamed = logger_stream.run_stream(spark, folder, state, max_files_per_trigger=1)
    batch = logger.new_readings(spark.createDataFrame(landings, LANDINGS), man, stored)
    assert streamed.count() == 16
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_feed_run_upserts_in_place_and_rerun_adds_nothing(spark, scratch_dir):
    from slopewatch.plans import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = os.path.join(scratch_dir, "results")
    readings = os.path.join(scratch_dir, "readings")
    original = spark.read.parquet(os.path.join(root, "results.parquet"))
    first = sorted(tuple(r) for r in jobs.all_feeds_run(spark, root, readings_out=readings, results_out=store).collect())
    stored_once = spark.read.parquet(store).count()
    appended_once = spark.read.parquet(readings).count()
    key = ["site_id", "station_id", "sensor_id", "slot"]
    batch = spark.createDataFrame(first, original.schema)
    same_key = None
    for k in key:
        c = batch[k].eqNullSafe(original[k])
        same_key = c if same_key is None else same_key & c
    new_keys = batch.join(original, same_key, "left_anti").count()
    # the store holds one row per key, so repeated stored keys are merged
    assert stored_once == original.dropDuplicates(key).count() + new_keys
    # a key the run matched keeps its stored attributes and takes the run's value
    matched = spark.createDataFrame(first, original.schema).alias("b").join(original.alias("o"), key)
    for r in matched.select("o.sensor_type", "o.observation_num", F.col("b.sensor_type").alias("bt"),
                            F.col("b.observation_num").alias("bo")).collect():
        assert (r.bt, r.bo) == (r.sensor_type, r.observation_num)
    second = sorted(tuple(r) for r in jobs.all_feeds_run(spark, root, readings_out=readings, results_out=store).collect())
    assert second == first
    assert spark.read.parquet(store).count() == stored_once
    assert spark.read.parquet(readings).count() == appended_once
