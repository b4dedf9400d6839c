"""Streamed logger results against a row-by-row version, whatever the batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from slopewatch.plans import logger
from slopewatch.plans.feed_rows import SLOT_KEY
from slopewatch.sources.tables import read_table
from slopewatch.streaming import logger_results, logger_stream
from tests.conftest import data_dir

DAY, STEP = dt.timedelta(days=1), dt.timedelta(minutes=10)


def slot_after(t: dt.datetime) -> dt.datetime:
    return t.replace(minute=t.minute // 10 * 10, second=0, microsecond=0) + STEP


def expected_rows(spark, root: str) -> dict:
    """(sensor key, slot) -> (value, source time), by looking at every known reading for every slot."""
    known = {}
    rows = logger.reduce_readings(read_table(spark, root, "logger_readings")).collect()
    for r in rows:
        known.setdefault(r.device_id, {})[r.ts] = (r.ts, r.ch1, r.ch3)
    for r in logger.q_new_readings(spark, root).collect():
        known.setdefault(r.device_id, {})[r.ts] = (max(r.ts, dt.datetime.fromisoformat(r.fetched_at)), r.ch1, r.ch3)
    sensors = sorted(
        (r.device_id, r.kind, (r.site_id, r.station_id, r.sensor_id))
        for r in read_table(spark, root, "sensor_config").where("kind in ('TM', 'EM') and device_id is not null").distinct().collect()
    )
    landings = [r.fetched_at for r in read_table(spark, root, "logger_files").select("fetched_at").collect()]
    out, slot = {}, slot_after(min(landings))
    while slot <= slot_after(max(landings)):
        newest = {d: max((t for t, (seen, *_) in held.items() if seen < slot), default=None) for d, held in known.items()}
        for device, kind, key in sensors:
            ts = newest.get(device)
            if ts is None or (*key, slot) in out:
                continue
            (_, v1, v3), back = known[device][ts], known[device].get(ts - DAY)
            if kind == "EM":
                p = back[1] if back else v1
                fields = [v1, p, None if None in (v1, p) else v1 - p]
            else:
                p1, p3 = back[1:] if back else (0, 0)
                fields = [v1, v3, p1, p3, None if None in (v1, p1) else v1 - p1, None if None in (v3, p3) else v3 - p3]
            out[(*key, slot)] = (None if None in fields else [float(f) for f in fields], ts)
        slot += STEP
    return out


def as_dict(rows) -> dict:
    return {tuple(r)[:4]: (r.value and [float(v) for v in r.value.split()], r.source_ts) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_results_match_a_row_by_row_version(spark, scale):
    root = data_dir(scale)
    got = logger_results.stream_results(spark, root).collect()
    expected = expected_rows(spark, root)
    assert len(got) == len(expected) > 0
    assert as_dict(got) == expected


def test_small_batches_and_restarts_change_nothing(spark, scratch_dir):
    root = data_dir("odd")
    names = ("logger_readings", "logger_manifest", "sensor_config", "results")
    readings, manifest, config, results = [read_table(spark, root, n) for n in names]
    files = read_table(spark, root, "logger_files")
    cuts = [None, *sorted(r.fetched_at for r in files.select("fetched_at").distinct().collect()), None]
    landings, store = f"{scratch_dir}/landings", f"{scratch_dir}/store"
    for after, until in zip(cuts, cuts[1:]):
        part = files.where((F.lit(after is None) | (F.col("fetched_at") > after)) & (F.lit(until is None) | (F.col("fetched_at") <= until)))
        part.coalesce(1).write.mode("append").parquet(landings)
        # a new state object on the same folders is what a restarted job has
        state = logger_results.LoggerResultsStream(f"{scratch_dir}/state", readings, manifest, config, results, store)
        logger_stream.run_stream(spark, landings, state)
    got = state.slot_results(spark)
    whole = logger_results.stream_results(spark, root)
    assert as_dict(got.collect()) == as_dict(whole.collect())
    stored = spark.read.parquet(store).select(*SLOT_KEY, "value").alias("s")
    same = [F.col(f"s.{k}").eqNullSafe(F.col(f"g.{k}")) for k in (*SLOT_KEY, "value")]
    assert got.alias("g").join(stored, same, "left_anti").count() == 0
    assert stored.groupBy(*SLOT_KEY).count().where("count > 1").count() == 0
