"""Telemetry feed: current snapshot plus history to extension, tilt and groundwater measures.

The snapshot holds one row per (device, channel) with a title. The feed picks,
per device and title, the channel with the oldest reading time (then the
smallest channel number), and looks back into history with the sorted as-of
lookup for the latest row at least 24 hours older, however old.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopewatch.functions.packing import FEED_TELEMETRY, num_text, pack_fields
from slopewatch.functions.timefmt import epoch_micros_to_local_text, hours_ago, ntz_literal, whole_minutes_between
from slopewatch.operators.asof import asof_latest, asof_latest_few
from slopewatch.operators.ranking import pick_first_by
from slopewatch.operators.replay import DEFAULT_FIRST_RUN, DEFAULT_RUNS, carry_forward, newest_per_run
from slopewatch.plans import feed_rows
from slopewatch.sources.tables import read_table

# Snapshot channel titles: tilt X, tilt Y (degrees), extensometer (mm), groundwater level (m).
TITLE_TILT_X = "傾斜X"
TITLE_TILT_Y = "傾斜Y"
TITLE_EXTENSION = "伸縮計"
TITLE_GROUNDWATER = "地下水位"
FEED_TITLES = (TITLE_TILT_X, TITLE_TILT_Y, TITLE_EXTENSION, TITLE_GROUNDWATER)
# Sensor names the legacy report treats as unnamed.
UNNAMED = ("", "False")

CH = "decimal(18,5)"
ARCSEC_PER_DEGREE = 3600
LOOKBACK_HOURS = 24
# Channels 1 to 4 of a device are in the history table, the others in its upper part.
CHANNELS = 10


def chosen_channels(current: DataFrame, titles: tuple[str, ...]) -> DataFrame:
    """Per (device, title): the channel with the oldest time, then the smallest channel number."""
    rows = current.where(F.col("title").isin(*titles))
    order = [F.col("ts").isNull(), F.col("ts"), F.col("channel")]
    return pick_first_by(
        rows.select("device_id", "title", "channel", "ts", "reading", "bp", "r", "sensor_name"),
        ["device_id", "title"],
        order,
    )


def history_axis(history: DataFrame, column: str) -> DataFrame:
    return history.select("device_id", "ts", F.col(column).alias("hv"))


def _lookback(probes: DataFrame, history: DataFrame, column: str, out: str) -> DataFrame:
    """Add struct ``out`` (ts, hv): the history row of ``column`` at or before ts - 24h, ties smallest."""
    p = probes.withColumn("_target", hours_ago("ts", LOOKBACK_HOURS))
    return asof_latest_few(
        p, history_axis(history, column), ["device_id"], "_target", "ts", payload=["ts", "hv"],
        ties_smallest=["hv"], out=out,
    ).drop("_target")


def _extension_fields(v: Column, matched: Column, back: Column) -> list[Column]:
    """Reading, the one 24 hours older (the reading itself without such a row) and the change."""
    p = F.when(matched, back.cast(CH)).otherwise(v)
    return [v, p, (v - p).cast(CH)]


def extension_latest(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per device: the extension channel's reading, its as-of value 24 hours older and the change."""
    chosen = chosen_channels(current, (TITLE_EXTENSION,))
    looked = _lookback(chosen, history, "ch1", "lb")
    matched = F.col("lb").isNotNull()
    v, p, change = _extension_fields(F.col("reading"), matched, F.col("lb.hv"))
    return looked.select(
        "device_id", "channel", "ts", v.alias("v"), p.alias("p"), change.alias("change"), matched.alias("matched")
    )


def _arcsec(x: Column) -> Column:
    return (x * F.lit(ARCSEC_PER_DEGREE)).cast(CH)


def _tilt_axis(present: Column, reading: Column, matched: Column, back: Column) -> tuple[Column, Column]:
    """One axis in arc-seconds, now and 24 hours earlier; 0 for a missing axis or lookback row."""
    zero = F.lit(0).cast(CH)
    return F.when(present, _arcsec(reading)).otherwise(zero), F.when(present & matched, _arcsec(back)).otherwise(zero)


def tilt_latest(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per device with a tilt channel: X and Y in arc-seconds, as-of lookbacks and changes."""
    chosen = chosen_channels(current, (TITLE_TILT_X, TITLE_TILT_Y))
    x = _lookback(chosen.where(F.col("title") == TITLE_TILT_X), history, "ch1", "lb")
    y = _lookback(chosen.where(F.col("title") == TITLE_TILT_Y), history, "ch3", "lb")
    axis_cols = ["device_id", "ts", "reading", "lb"]
    j = x.select(*axis_cols).alias("x").join(y.select(*axis_cols).alias("y"), "device_id", "full")
    has_x = F.col("x.device_id").isNotNull()
    has_y = F.col("y.device_id").isNotNull()
    xv, px = _tilt_axis(has_x, F.col("x.reading"), F.col("x.lb").isNotNull(), F.col("x.lb.hv"))
    yv, py = _tilt_axis(has_y, F.col("y.reading"), F.col("y.lb").isNotNull(), F.col("y.lb.hv"))
    return j.select(
        F.coalesce(F.col("x.device_id"), F.col("y.device_id")).alias("device_id"),
        F.least(F.col("x.ts"), F.col("y.ts")).alias("source_ts"),
        xv.alias("x"), yv.alias("y"), px.alias("px"), py.alias("py"),
        (xv - px).cast(CH).alias("dx"), (yv - py).cast(CH).alias("dy"),
        has_x.alias("has_x"), has_y.alias("has_y"),
    )


def groundwater_level(current: DataFrame) -> DataFrame:
    """Per device: level = reading - offset, relative = level - normal level."""
    chosen = chosen_channels(current, (TITLE_GROUNDWATER,))
    level = (F.col("reading") - F.col("bp")).cast(CH)
    return chosen.select(
        "device_id", "channel", "ts", level.alias("level"), (level - F.col("r")).cast(CH).alias("relative")
    )


def _named(current: DataFrame) -> DataFrame:
    return current.where(F.col("sensor_name").isNotNull() & ~F.col("sensor_name").isin(*UNNAMED))


def extension_legacy(current: DataFrame, history: DataFrame) -> DataFrame:
    """Legacy extension measure per named channel: 'v v change', '' without a lookback row."""
    rows = _named(current).where(F.col("title") == TITLE_EXTENSION).select(
        "device_id", "channel", "sensor_name", "ts", "reading"
    )
    looked = _lookback(rows, history, "ch1", "lb")
    v = F.col("reading")
    p = F.col("lb.hv").cast(CH)
    change = (v - p).cast(CH)
    value = F.when(F.col("lb").isNull(), F.lit("")).otherwise(pack_fields([num_text(v), num_text(v), num_text(change)]))
    return looked.select("device_id", "channel", "sensor_name", "ts", change.alias("change"), value.alias("value"))


def tilt_legacy(current: DataFrame, history: DataFrame) -> DataFrame:
    """Legacy tilt: X and Y paired per device, offsets subtracted, as-of changes, in arc-seconds."""
    return _tilt_legacy(current, history).drop("channel")


def _tilt_legacy(current: DataFrame, history: DataFrame) -> DataFrame:
    """``tilt_legacy`` with the channel of its Y axis."""
    chosen = chosen_channels(_named(current), (TITLE_TILT_X, TITLE_TILT_Y))
    x = _lookback(chosen.where(F.col("title") == TITLE_TILT_X), history, "ch1", "lb")
    y = _lookback(chosen.where(F.col("title") == TITLE_TILT_Y), history, "ch3", "lb")
    cols = ["device_id", "channel", "reading", "bp", "lb", "sensor_name"]
    j = x.select(*cols).alias("x").join(y.select(*cols).alias("y"), "device_id")
    zero = F.lit(0).cast(CH)

    def fields(a: str):
        v = _arcsec(F.col(f"{a}.reading"))
        c = F.when(F.col(f"{a}.bp").isNull(), zero).otherwise(_arcsec(F.col(f"{a}.reading") - F.col(f"{a}.bp")))
        d = F.when(F.col(f"{a}.lb").isNotNull(), (v - _arcsec(F.col(f"{a}.lb.hv"))).cast(CH))
        return v, c, d

    xv, cx, dx = fields("x")
    yv, cy, dy = fields("y")
    value = pack_fields([num_text(c) for c in (xv, yv, cx, cy, dx, dy)])
    return j.select(
        "device_id", F.col("y.channel").alias("channel"), F.col("y.sensor_name").alias("sensor_name"),
        xv.alias("x"), yv.alias("y"), cx.alias("cx"), cy.alias("cy"), dx.alias("dx"), dy.alias("dy"),
        value.alias("value"),
    )


def legacy_values(current: DataFrame, history: DataFrame) -> DataFrame:
    """Per sensor name its live packed value: extension, tilt or groundwater, of the greatest device and channel."""
    level = F.col("reading") - F.col("bp")
    water = _named(current).where(F.col("title") == TITLE_GROUNDWATER).withColumn(
        "value", pack_fields([num_text(level.cast(CH)), num_text((level - F.col("r")).cast(CH))])
    )
    cols = ["sensor_name", "device_id", "channel", "value"]
    rows = extension_legacy(current, history).select(*cols).unionByName(_tilt_legacy(current, history).select(*cols))
    newest = F.max_by(F.struct("value"), F.struct("device_id", "channel")).alias("_v")
    return rows.unionByName(water.select(*cols)).groupBy("sensor_name").agg(newest).select("sensor_name", "_v.value")


def duplicate_channels(current: DataFrame) -> DataFrame:
    """Devices with several current channels of one title, and which one the feed uses."""
    order = [F.col("ts").isNull(), F.col("ts"), F.col("channel")]
    stats = current.groupBy("device_id", "title").agg(
        F.count(F.lit(1)).alias("channels"), F.max("ts").alias("newest_ts")
    )
    chosen = pick_first_by(current.select("device_id", "title", "channel", "ts"), ["device_id", "title"], order, ["channel"])
    return (
        stats.where(F.col("channels") > 1)
        .join(chosen, ["device_id", "title"])
        .select("device_id", "title", "channels", F.col("channel").alias("chosen_channel"), "newest_ts")
    )


def change_history(history: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Each distinct history row (or each row of ``probes``, extra columns kept) with the as-of
    row 24 hours older and the change of ch1 and ch3."""
    rows = history.select("device_id", "ts", "ch1", "ch3").distinct()
    probes = (rows if probes is None else probes).withColumn("_target", hours_ago("ts", LOOKBACK_HOURS))
    extra = [c for c in probes.columns if c not in ("device_id", "ts", "ch1", "ch3", "_target")]
    looked = asof_latest(
        probes, rows, ["device_id"], "_target", "ts", payload=["ts", "ch1", "ch3"],
        ties_smallest=["ch1", "ch3"], out="prev",
    )
    return looked.select(
        "device_id", "ts", "ch1", "ch3",
        F.col("prev.ts").alias("prev_ts"), F.col("prev.ch1").alias("prev_ch1"), F.col("prev.ch3").alias("prev_ch3"),
        (F.col("ch1") - F.col("prev.ch1")).cast("decimal(12,3)").alias("d1"),
        (F.col("ch3") - F.col("prev.ch3")).cast("decimal(14,5)").alias("d3"),
        *extra,
    )


def replay_slots(history: DataFrame, first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS) -> DataFrame:
    """For every run, each device's newest history row at that run and its as-of change.

    History is first reduced to the newest row per (device, run), the only rows
    a run can carry, so the as-of lookup runs for at most devices x runs rows.
    """
    rows = history.select("device_id", "ts", "ch1", "ch3").distinct()
    survivors = newest_per_run(rows, ["device_id"], "ts", ("ch1", "ch3"), first_run, runs)
    carried = carry_forward(change_history(history, survivors), ["device_id"], "ts", ("ch1", "ch3"), first_run, runs)
    return carried.select("device_id", "slot", F.col("ts").alias("source_ts"), "ch1", "ch3", "prev_ts", "d1", "d3")


def snapshot_age(current: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """Per feed channel: whole minutes from its reading time to the run time."""
    return current.where(F.col("title").isin(*FEED_TITLES)).select(
        "device_id", "channel", "title", "ts",
        whole_minutes_between(F.col("ts"), ntz_literal(run_time)).alias("age_minutes"),
        F.col("reading").isNull().alias("reading_null"),
    )


def micros_to_text(micros: DataFrame, zone: str = "Asia/Taipei") -> DataFrame:
    """Epoch microseconds to local ISO text in whole seconds (fraction dropped)."""
    return micros.select("device_id", "channel", "micros", epoch_micros_to_local_text(F.col("micros"), zone).alias("text"))


def select_telemetry_sensors(config: DataFrame) -> DataFrame:
    """Config rows the telemetry feed writes: source exactly 'procal'; the enable flag is ignored."""
    return config.where(F.col("source") == FEED_TELEMETRY)


def results_rows(config: DataFrame, current: DataFrame, history: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """The telemetry feed's result rows for one run: EM, TM and GW sensors with a channel."""
    sensors = select_telemetry_sensors(config).select(*feed_rows.KEY, *feed_rows.SENSOR_COLUMNS)
    em = extension_latest(current, history).select(
        "device_id", F.lit("EM").alias("kind"), F.col("ts").alias("source_ts"),
        pack_fields([num_text(F.col(c)) for c in ("v", "p", "change")]).alias("value"),
    )
    tm = tilt_latest(current, history).select(
        "device_id", F.lit("TM").alias("kind"), "source_ts",
        pack_fields([num_text(F.col(c)) for c in ("x", "y", "px", "py", "dx", "dy")]).alias("value"),
    )
    gw = groundwater_level(current).select(
        "device_id", F.lit("GW").alias("kind"), F.col("ts").alias("source_ts"),
        pack_fields([num_text(F.col(c)) for c in ("level", "relative")]).alias("value"),
    )
    measures = em.unionByName(tm).unionByName(gw)
    joined = feed_rows.one_per_key(sensors.join(measures, ["device_id", "kind"]), feed_rows.KEY)
    return feed_rows.result_rows(joined, F.col("value"), FEED_TELEMETRY, F.col("source_ts"), run_time)


def replay_rows(
    config: DataFrame, current: DataFrame, history: DataFrame, history_upper: DataFrame,
    first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS,
) -> DataFrame:
    """The telemetry feed's result rows for every run of the span, from history.

    A device's newest history row at a run stands in for its snapshot; the
    snapshot itself only says which channel holds which measure, and gives the
    offset and normal level. Measures are computed once per carried row.
    """
    lower = history.select("device_id", "ts", *[f"ch{i}" for i in range(1, 5)])
    survivors = newest_per_run(lower, ["device_id"], "ts", ("ch1", "ch3"), first_run, runs)
    upper = history_upper.select("device_id", "ts", *[f"ch{i}" for i in range(5, CHANNELS + 1)])
    titles = {TITLE_EXTENSION: "em", TITLE_TILT_X: "x", TITLE_TILT_Y: "y", TITLE_GROUNDWATER: "gw"}
    channels = chosen_channels(current, FEED_TITLES).groupBy("device_id").agg(
        *[F.max(F.when(F.col("title") == t, F.struct("channel", "bp", "r"))).alias(name) for t, name in titles.items()]
    )
    rows = change_history(history, survivors).join(upper, ["device_id", "ts"], "left").join(channels, "device_id")

    readings = F.array(*[F.col(f"ch{i}").cast(CH) for i in range(1, CHANNELS + 1)])
    em, x, y, gw = [F.get(readings, F.col(f"{name}.channel") - 1) for name in titles.values()]
    matched = F.col("prev_ts").isNotNull()
    xv, px = _tilt_axis(F.col("x").isNotNull(), x, matched, F.col("prev_ch1"))
    yv, py = _tilt_axis(F.col("y").isNotNull(), y, matched, F.col("prev_ch3"))
    level = (gw - F.col("gw.bp")).cast(CH)
    fields = {
        "EM": (F.col("em").isNotNull(), _extension_fields(em, matched, F.col("prev_ch1"))),
        "TM": (F.col("x").isNotNull() | F.col("y").isNotNull(), [xv, yv, px, py, (xv - px).cast(CH), (yv - py).cast(CH)]),
        "GW": (F.col("gw").isNotNull(), [level, (level - F.col("gw.r")).cast(CH)]),
    }
    measures = [
        F.when(present, F.struct(pack_fields([num_text(f) for f in parts]).alias("value"))).alias(kind)
        for kind, (present, parts) in fields.items()
    ]
    carried = carry_forward(rows.select("device_id", "ts", "run_k", *measures), ["device_id"], "ts", (), first_run, runs)
    measure = F.coalesce(*[F.when(F.col("kind") == kind, F.col(kind)) for kind in fields])
    sensors = select_telemetry_sensors(config).select(*feed_rows.KEY, *feed_rows.SENSOR_COLUMNS)
    joined = sensors.join(carried, "device_id").withColumn("measure", measure).where(F.col("measure").isNotNull())
    joined = feed_rows.one_per_key(joined.drop(*fields), feed_rows.SLOT_KEY)
    return feed_rows.result_rows(joined, F.col("measure.value"), FEED_TELEMETRY, F.col("ts"), F.col("run_time"))


def results_replay(
    config: DataFrame, current: DataFrame, history: DataFrame, history_upper: DataFrame,
    first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS,
) -> DataFrame:
    """Value and source time of the rows of ``replay_rows``."""
    return replay_rows(config, current, history, history_upper, first_run, runs).select(*feed_rows.REPLAY_COLUMNS)


# ---- entry points over a table folder -------------------------------------------------------


def _cur_hist(spark: SparkSession, root: str):
    return read_table(spark, root, "telemetry_current"), read_table(spark, root, "telemetry_history")


def q_extension_latest(spark: SparkSession, root: str) -> DataFrame:
    return extension_latest(*_cur_hist(spark, root))


def q_tilt_latest(spark: SparkSession, root: str) -> DataFrame:
    return tilt_latest(*_cur_hist(spark, root))


def q_groundwater_level(spark: SparkSession, root: str) -> DataFrame:
    return groundwater_level(read_table(spark, root, "telemetry_current"))


def q_extension_legacy(spark: SparkSession, root: str) -> DataFrame:
    return extension_legacy(*_cur_hist(spark, root))


def q_tilt_legacy(spark: SparkSession, root: str) -> DataFrame:
    return tilt_legacy(*_cur_hist(spark, root))


def q_duplicate_channels(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_channels(read_table(spark, root, "telemetry_current"))


def q_change_history(spark: SparkSession, root: str) -> DataFrame:
    return change_history(read_table(spark, root, "telemetry_history"))


def q_replay_slots(spark: SparkSession, root: str) -> DataFrame:
    return replay_slots(read_table(spark, root, "telemetry_history"))


def q_snapshot_age(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_age(read_table(spark, root, "telemetry_current"), feed_rows.DEFAULT_RUN_TIME)


def q_results_replay(spark: SparkSession, root: str) -> DataFrame:
    upper = read_table(spark, root, "telemetry_history_upper")
    return results_replay(read_table(spark, root, "sensor_config"), *_cur_hist(spark, root), upper)
