"""Worked examples for the column functions and operators, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slopewatch.functions.geometry import azimuth_deg, displacement_mm
from slopewatch.functions.packing import parse_remark, provenance_remark
from slopewatch.functions.timefmt import next_slot, parse_logger_time
from slopewatch.operators.asof import asof_latest
from slopewatch.operators.trimmed import trimmed_means
from slopewatch.plans import gnss

T = dt.datetime
POS_SCHEMA = "device_id string, ts timestamp_ntz, e double, n double, h double"


def test_next_slot_is_floor_plus_ten(spark):
    df = spark.createDataFrame(
        [(T(2024, 1, 2, 10, 0, 0),), (T(2024, 1, 2, 10, 9, 59),), (T(2024, 12, 31, 23, 59, 59),)], "ts timestamp_ntz"
    )
    got = [r[0] for r in df.select(next_slot("ts")).collect()]
    assert got == [T(2024, 1, 2, 10, 10), T(2024, 1, 2, 10, 10), T(2025, 1, 1, 0, 0)]


def test_displacement_and_azimuth(spark):
    rows = [(0.003, 0.004, 0.012), (1.0, 0.0, 0.0), (0.0, -1.0, 0.0), (-1.0, 0.0, 0.0), (-1.0, 2.0, 0.0),
            (-0.01, 1.0, 0.0), (0.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "de double, dn double, dh double")
    out = df.select(
        displacement_mm(F.col("de"), F.col("dn"), F.col("dh")).alias("d3"),
        displacement_mm(F.col("de"), F.col("dn")).alias("d2"),
        azimuth_deg(F.col("de"), F.col("dn")).alias("az"),
    ).collect()
    assert (out[0].d3, out[0].d2) == (13.0, 5.0)
    assert [r.az for r in out] == [36, 90, 180, 270, 334, 0, 0]


def test_logger_time_forms(spark):
    texts = ["2024/01/01 00:00:00", "2024/1/2 0:0:0", "2024-1-2 3:4:5", "not a time", "", "2024/02/30 00:00:00",
             "2024/01/01 24:00:00", "2024/01/01 00:00:00.5", "2024/01-01 00:00:00", "2024/01/01 00:00:60",
             "2024/01/01 00:60:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_logger_time("t")).collect()]
    assert got[:3] == [T(2024, 1, 1), T(2024, 1, 2), T(2024, 1, 2, 3, 4, 5)]
    assert got[3:] == [None] * 8


def test_remark_round_trip(spark):
    df = spark.createDataFrame([("D1", T(2025, 3, 1, 0, 0, 0, 318431)), ("D2", T(2025, 3, 1, 1, 2, 3))],
                               "d string, ts timestamp_ntz")
    rows = df.select(parse_remark(provenance_remark("Geostar", F.col("d"), F.col("ts"))).alias("r")).collect()
    assert [(r.r.feed, r.r.device_id, r.r.source_ts) for r in rows] == [
        ("Geostar", "D1", T(2025, 3, 1, 0, 0, 0, 318431)), ("Geostar", "D2", T(2025, 3, 1, 1, 2, 3))]


def test_trimmed_mean_examples(spark):
    rows = [("a", float(v)) for v in range(1, 29)]
    rows += [("b", float(v)) for v in range(1, 30)]
    rows += [("c", float(v)) for v in list(range(1, 30)) + [1000]]
    rows += [("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.mean_v for r in trimmed_means(df, ["k"], ["v"]).collect()}
    assert got["a"] is None
    assert got["b"] == 15.0
    assert got["c"] == 15.5


def test_asof_boundaries_and_ties(spark):
    base = T(2024, 1, 2, 12, 0, 0)
    data = spark.createDataFrame(
        [
            ("d1", base - dt.timedelta(hours=24), 2.0, 0.0, 0.0),
            ("d1", base - dt.timedelta(hours=24), 1.0, 0.0, 0.0),   # same time, smaller e wins
            ("d2", base - dt.timedelta(hours=24, seconds=1), 5.0, 0.0, 0.0),
            ("d3", base - dt.timedelta(hours=23, minutes=59), 7.0, 0.0, 0.0),
            ("d4", base - dt.timedelta(days=9), 9.0, 0.0, 0.0),      # many buckets back
        ],
        POS_SCHEMA,
    )
    probes = spark.createDataFrame([(d, base) for d in ("d1", "d2", "d3", "d4", "d5")], "device_id string, ts timestamp_ntz")
    probes = probes.withColumn("target", F.col("ts") - F.expr("INTERVAL 24 HOURS"))
    got = {
        r.device_id: (None if r.m is None else r.m.e)
        for r in asof_latest(probes, data, ["device_id"], "target", "ts", ["ts", "e"], ["e", "n", "h"], out="m").collect()
    }
    assert got == {"d1": 1.0, "d2": 5.0, "d3": None, "d4": 9.0, "d5": None}


def test_asof_equals_brute_force(spark):
    rng = random.Random(7)
    rows = []
    start = T(2025, 3, 1)
    for dev in ("a", "b", "hot"):
        n = 600 if dev == "hot" else 80
        for _ in range(n):
            ts = start + dt.timedelta(minutes=rng.randrange(0, 6 * 24 * 60))
            rows.append((dev, ts, float(rng.randrange(0, 5)), 0.0, 0.0))
    df = spark.createDataFrame(rows, POS_SCHEMA)
    got = {(r.device_id, r.ts, r.e): r.lookback_ts for r in gnss.movement_history(df).collect()}
    for (dev, ts, e) in got:
        older = [(t, ee) for (d, t, ee, _, _) in rows if d == dev and t <= ts - dt.timedelta(hours=24)]
        want = max(older)[0] if older else None
        assert got[(dev, ts, e)] == want


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_asof_hands_rows_on_between_ranges(spark, ranges):
    """Few data rows among many probes, so that whole ranges hold none; NULL keys and times match nothing."""
    rng = random.Random(ranges)
    start = T(2025, 3, 1)

    def some(n, *keys):
        return [(rng.choice(keys), rng.choice([None, *[start + dt.timedelta(minutes=rng.randrange(4000)) for _ in range(20)]]),
                 rng.choice([None, 1.0, 2.0])) for _ in range(n)]

    data, probes = some(40, "a", "busy", "busy", None), some(900, "a", "busy", "busy", "busy", "unknown", None)
    schema = "device_id string, ts timestamp_ntz, v double"
    settings = {"spark.sql.shuffle.partitions": str(ranges), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = asof_latest(spark.createDataFrame(probes, schema), spark.createDataFrame(data, schema), ["device_id"], "ts", "ts",
                            ["ts", "v"], ["v"], out="m")
        got = Counter((r.device_id, r.ts, r.v, r.m and tuple(r.m)) for r in found.collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

    def latest(device, at):
        older = [(t, -(v or 9), v) for d, t, v in data if device and at and t and d == device and t <= at]
        return (max(older)[0], max(older)[2]) if older else None

    assert got == Counter((d, t, v, latest(d, t)) for d, t, v in probes)


def test_previous_data_day_skips_gaps(spark):
    df = spark.createDataFrame(
        [("d", T(2024, 1, 1, 1), 0.0, 0.0, 0.0), ("d", T(2024, 1, 2, 1), 0.0, 0.0, 0.0), ("d", T(2024, 1, 5, 1), 0.0, 0.0, 0.0)],
        POS_SCHEMA,
    )
    got = {r.day: (r.previous_day, r.gap_days) for r in gnss.previous_data_day(df).collect()}
    assert got[dt.date(2024, 1, 5)] == (dt.date(2024, 1, 2), 3)
    assert got[dt.date(2024, 1, 1)] == (None, None)


def test_gnss_value_rules(spark):
    config = spark.createDataFrame(
        [("S", "ST", "G1", "g1", "Y", "GPSForecast3db", "GPS", "10", "Geostar"),
         ("S", "ST", "G2", "g2", "Y", "GPSForecast3db", "GPS", "10", "Geostar"),
         ("S", "ST", "G3", "g3", "Y", "GPSForecast3db", "GPS", "10", "Geostar"),
         ("S", "ST", "G4", "g1", "y", "GPSForecast3db", "GPS", "10", "Geostar")],
        "site_id string, station_id string, sensor_id string, device_id string, enabled string, sensor_type string,"
        " kind string, observation_num string, source string",
    )
    rows = [("g1", T(2025, 3, 2, 12), 1.0, 1.0, 1.0)]                     # under 24 hours of data
    rows += [("g2", T(2025, 3, 1, 0, m), 1.0, 1.0, 1.0) for m in range(20)]  # lookback, 20 rows on the day
    rows += [("g2", T(2025, 3, 2, 12), 1.0, 1.0, 1.0)]
    out = {r.sensor_id: r.value for r in gnss.results_rows(config, spark.createDataFrame(rows, POS_SCHEMA), T(2025, 3, 2, 12, 3)).collect()}
    assert out == {"G1": "", "G2": None, "G3": None}


def test_largest_spread_equals_brute_force(spark):
    import itertools
    import math

    rnd = random.Random(7)
    rows = []
    # random clouds of several sizes, a one-point group and exact repeats
    for g in range(6):
        for _ in range(rnd.choice([2, 3, 5, 40])):
            rows.append((f"g{g}", rnd.uniform(-1, 1), rnd.uniform(-1, 1), rnd.uniform(-1, 1)))
    rows.append(("single", 1.0, 2.0, 3.0))
    rows += [("repeat", 0.5, 0.5, 0.5)] * 3 + [("repeat", 0.5, 0.5, 0.6)]
    # points on a sphere, where the bound prunes least
    for k in range(60):
        theta, phi = rnd.uniform(0, 2 * math.pi), math.acos(rnd.uniform(-1, 1))
        rows.append(("sphere", math.sin(phi) * math.cos(theta), math.sin(phi) * math.sin(theta), math.cos(phi)))
    df = spark.createDataFrame(rows, "k string, e double, n double, h double")
    got = {r.k: r.spread for r in gnss.largest_spread(df, ["k"]).collect()}
    expected = {}
    for key, pts in itertools.groupby(sorted(rows), key=lambda r: r[0]):
        pts = [p[1:] for p in pts]
        expected[key] = max(math.dist(a, b) for a in pts for b in pts)
    assert got.keys() == expected.keys()
    for key in expected:
        assert math.isclose(got[key], expected[key], rel_tol=1e-12, abs_tol=1e-15), key


def test_asof_few_probes_equal_sorted_lookup(spark):
    from slopewatch.operators.asof import asof_latest_few

    rng = random.Random(11)
    start = T(2025, 3, 1)
    data = [(dev, start + dt.timedelta(minutes=rng.randrange(0, 3 * 24 * 60)), float(rng.randrange(0, 4)))
            for dev in ("a", "b", "hot") for _ in range(300 if dev == "hot" else 40)]
    data.append(("a", data[0][1], None))  # a NULL value tied with a real one at the same time
    probes = [(dev, start + dt.timedelta(minutes=rng.randrange(-60, 4 * 24 * 60))) for dev in ("a", "b", "hot", "none")
              for _ in range(3)]
    probes.append(probes[0])  # a repeated probe keeps both rows
    d = spark.createDataFrame(data, "device_id string, ts timestamp_ntz, v double")
    p = spark.createDataFrame(probes, "device_id string, t timestamp_ntz")
    args = (p, d, ["device_id"], "t", "ts", ["ts", "v"], ["v"])
    few = sorted((r.device_id, r.t, None if r.m is None else tuple(r.m)) for r in asof_latest_few(*args, out="m").collect())
    full = sorted((r.device_id, r.t, None if r.m is None else tuple(r.m)) for r in asof_latest(*args, out="m").collect())
    assert few == full and len(few) == len(probes)


def test_trimmed_means_of_many_tasks_in_one_scan(spark, scratch_dir):
    import math
    rng = random.Random(8)
    rows = [(rng.choice(["a", "b", None]), rng.randrange(3), rng.choice([None, math.nan, *[rng.gauss(0, 9) for _ in range(9)]]), 1.5)
            for _ in range(3000)] + [("empty", 0, None, None)]
    path = f"{scratch_dir}/values"
    spark.createDataFrame(rows, "k string, j int, v double, w double").repartition(7).write.parquet(path)
    means = trimmed_means(spark.read.parquet(path), ["k", "j"], ["v", "w"], trim=5, rows="n")
    got = {(r.k, r.j): r for r in means.collect()}
    assert means._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
    assert set(got) == {(k, j) for k, j, *_ in rows}
    for key, r in got.items():
        own = [v for k, j, v, _ in rows if (k, j) == key]
        kept = sorted(v for v in own if v is not None and not math.isnan(v))[5:-5]
        assert r.n == len(own)
        assert (r.mean_v is None) == (not kept) and (not kept or abs(r.mean_v - sum(kept) / len(kept)) < 1e-9)
    assert trimmed_means(spark.read.parquet(path), ["k"], ["v"]).where("k = 'empty'").count() == 0
