"""Reports: rendering, archive repair and inventory, import, layered values; and filling gaps in stored results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from slopewatch.plans import gap_repair, gnss, legacy_report, logger, results, telemetry
from slopewatch.sources.tables import read_table
from tests.conftest import data_dir

RUN = dt.datetime(2025, 3, 31, 0, 3, 20)
SLOT = dt.datetime(2025, 3, 31, 0, 0)
RESULTS = (
    "site_id string, station_id string, sensor_id string, sensor_type string, kind string, slot timestamp_ntz, slot_text string,"
    " fetched_at string, observation_num string, sensor_status string, value string, remark string, cgi_data string"
)


def report(*sensors: tuple[str, str, str]) -> str:
    """A small report made up for these tests: (sensor id, time, text) in one station."""
    body = "".join(f'<sensor sensorId="{i}" sensor_type="ExtensoMeter" time="{t}">{v}</sensor>' for i, t, v in sensors)
    return (
        '<file_attribute mteam_id="T" time="old"><tenmin_a_ds_data><site_data siteid="1">'
        f'<station stationId="a">{body}</station></site_data></tenmin_a_ds_data></file_attribute>'
    )


def files(spark, **named):
    rows = [(path.replace("__", "/") + "_10min_a_ds_data.xml" if path != "current" else "t/10min_a_ds_data.xml", xml) for path, xml in named.items()]
    return spark.createDataFrame(rows, "path string, xml string")


def stored(spark, *rows):
    """Result rows of station 1/a from (sensor id, slot, fetched_at, value)."""
    full = [("1", "a", i, "ExtensoMeter", "EM", slot, "", fetched, "3", "0", v, None, "") for i, slot, fetched, v in rows]
    return spark.createDataFrame(full, RESULTS)


ARCHIVE = {
    "t__amhist__2025__0331__0000": report(("x", "old", "1"), ("y", "old", "2"), ("z", "old", "")),
    "t__amhist__2025__0331__0003": report(("x", "old", "1")),
    "t__amhist__2025__0331__0010": "<file_attribute><cut",
    "t__amhist__2025__1331__0010": report(("x", "old", "1")),
}


# a report made up for this test, with what a rewrite must keep
ODD = """<?xml version="1.0"?><!-- before -->
<file_attribute b='1' a="&lt;&quot;&#9;">
<!-- kept --><tenmin_a_ds_data><site_data><station>
<sensor sensorId="x" time="old"><!-- c -->1</sensor> <sensor sensorId="y">2</sensor><sensor sensorId="z" k="v">&amp; 3 ></sensor>
<p:note xmlns:p="u">some <b> bold </b> text</p:note><none></none></station></site_data></tenmin_a_ds_data></file_attribute>"""
ODD_PATCHED = """<file_attribute b="1" a="&lt;&quot;&#9;" time="2025-03-31 00:03:20">
  <!-- kept -->
  <tenmin_a_ds_data>
    <site_data>
      <station>
        <sensor sensorId="x" time="2025-03-31 00:03:20">
          <!-- c -->
        </sensor>
        <sensor sensorId="y" time="2025-03-31 00:03:20"></sensor>
        <sensor sensorId="z" k="v">&amp; 3 &gt;</sensor>
        <p:note xmlns:p="u">some <b> bold </b> text</p:note>
        <none/>
      </station>
    </site_data>
  </tenmin_a_ds_data>
</file_attribute>
"""


def test_layered_report(spark, scratch_dir):
    current = files(spark, current=report(("x", "old", "1"), ("y", "old", "2"), ("z", "old", "3")))
    snapshot = spark.createDataFrame(
        [("d1", 7, "地下水位", RUN, 5, 1, 1, "x"), ("d1", 8, "地下水位", RUN, 9, 1, 1, "y"), ("d2", 1, "地下水位", RUN, 5, 1, None, "y"),
         ("d2", 2, "地下水位", RUN, 5, 1, 1, "False")],
        "device_id string, channel int, title string, ts timestamp_ntz, reading int, bp int, r int, sensor_name string",
    ).withColumns({c: F.col(c).cast("decimal(18,5)") for c in ("reading", "bp", "r")})
    history = spark.createDataFrame([], "device_id string, ts timestamp_ntz, ch1 decimal(10,3), ch3 decimal(12,5)")
    res = stored(spark, ("x", SLOT, "a", "7"), ("x", SLOT, "b", "8"), ("z", SLOT - dt.timedelta(days=1), "c", "9"))
    now = "2025-03-31 00:03:20"
    rows = legacy_report.layered_rows(current, res, snapshot, history, RUN).collect()
    assert {r.sensor_id: (r.layer, r.value, r.time) for r in rows} == {
        "x": ("results", "8", now), "y": ("telemetry", None, now), "z": ("template", "3", "old")}
    counts = legacy_report.run(current, res, snapshot, history, RUN, scratch_dir, f"{scratch_dir}/store")
    assert tuple(counts.first()) == (3, 0)
    assert os.path.exists(f"{scratch_dir}/t/amhist/2025/0331/0003_10min_a_ds_data.xml")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_gap_repair_fills_what_the_replays_have_and_the_store_lacks(spark, scratch_dir, scale):
    root = data_dir(scale)
    keys = ["site_id", "station_id", "sensor_id", "slot"]
    held = {tuple(r) for r in read_table(spark, root, "results").select(*keys).collect()}
    grid = [s for *_, s in held if s and s.minute % 10 == 0 and s.second == s.microsecond == 0]
    expected = {}
    for feed, replay in (("Geostar", gnss), ("FTP", logger), ("procal", telemetry)):
        for r in replay.q_results_replay(spark, root).where(F.col("slot").between(min(grid), max(grid))).collect():
            if tuple(r)[:4] not in held:
                expected[tuple(r)[:4]] = (r.value, r.source_ts, feed)
    got = gap_repair.q_missing_rows(spark, root).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == expected
    if scale == "sf0.001":
        store = f"{scratch_dir}/store"
        assert gap_repair.run(spark, root, store).count() == len(expected)
        assert gap_repair.run(spark, root, store).count() == 0


def test_gap_repair_covers_the_whole_span_of_the_store(spark, scratch_dir):
    store, first = f"{scratch_dir}/store", dt.datetime(2025, 4, 2)
    slots = [first + dt.timedelta(minutes=10 * i) for i in range(3)]
    results.write_results(stored(spark, ("x", slots[0], "a", "1"), ("x", slots[2], "a", "2")), store)
    added = gap_repair.run(spark, data_dir("sf0.001"), store)
    assert {r.slot for r in added.select("slot").distinct().collect()} == set(slots)


def test_compacting_a_store_leaves_each_key_once(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    results.write_results(stored(spark, ("x", SLOT, "a", "1"), ("x", SLOT, "b", "2"), ("y", None, "a", "3")), store)
    for _ in range(2):
        results.run_compact(spark.read.parquet(store), store)
        assert {(r.sensor_id, r.value) for r in spark.read.parquet(store).collect()} == {("x", "2"), ("y", "3")}
        assert spark.read.parquet(store).count() == 2
