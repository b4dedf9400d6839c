"""GNSS feed: movement, distance from the first position and daily trimmed means.

All devices are processed in one plan. Per-device top-1 rows are partial
aggregates, the 24-hour lookback is the sorted as-of lookup, and the daily
means are trimmed without collecting a day's values, so a high-rate receiver
holding a large share of the rows does not land in one task.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slopewatch.functions.geometry import azimuth_deg, displacement_mm
from slopewatch.functions.packing import FEED_GNSS, fmt3, pack_fields
from slopewatch.functions.timefmt import hours_ago
from slopewatch.operators.asof import asof_latest
from slopewatch.operators.ranking import newest_key, oldest_key, pick_newest, pick_oldest
from slopewatch.operators.replay import DEFAULT_FIRST_RUN, DEFAULT_RUNS, carry_forward, newest_per_run
from slopewatch.operators.trimmed import trimmed_means
from slopewatch.plans import feed_rows
from slopewatch.session import materialize
from slopewatch.sources.tables import read_table

# Equal times are broken by the smallest easting, then northing, then height (NULLs last).
TIES = ("e", "n", "h")
COORDS = ("e", "n", "h")
LOOKBACK_HOURS = 24
TRIM = 14
GNSS_TYPE = "GPSForecast3db"


def positions_of(positions: DataFrame) -> DataFrame:
    return positions.select("device_id", "ts", "e", "n", "h")


def distinct_positions(positions: DataFrame) -> DataFrame:
    return positions_of(positions).distinct()


def with_lookback(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Add struct ``lb`` (ts, e, n, h): the latest position at least 24 hours before ``ts``."""
    probes = rows.withColumn("_target", hours_ago("ts", LOOKBACK_HOURS))
    matched = asof_latest(
        probes,
        positions_of(positions),
        ["device_id"],
        "_target",
        "ts",
        payload=["ts", *COORDS],
        ties_smallest=TIES,
        out="lb",
    )
    return matched.drop("_target")


def movement_columns(prefix: str = "lb") -> list:
    d_e = (F.col("e") - F.col(f"{prefix}.e")).alias("d_e")
    d_n = (F.col("n") - F.col(f"{prefix}.n")).alias("d_n")
    d_h = (F.col("h") - F.col(f"{prefix}.h")).alias("d_h")
    return [F.col(f"{prefix}.ts").alias("lookback_ts"), d_e, d_n, d_h]


def add_movement(df: DataFrame) -> DataFrame:
    """From ``lb`` add lookback_ts, deltas, 3D and planar millimetres and azimuth."""
    out = df.select("*", *movement_columns())
    return (
        out.withColumn("disp3d", displacement_mm(F.col("d_e"), F.col("d_n"), F.col("d_h")))
        .withColumn("disp2d", displacement_mm(F.col("d_e"), F.col("d_n")))
        .withColumn("azimuth", azimuth_deg(F.col("d_e"), F.col("d_n")))
        .drop("lb")
    )


def movement_history(positions: DataFrame) -> DataFrame:
    """Every distinct position with its movement against the position 24 hours older."""
    rows = distinct_positions(positions)
    out = add_movement(with_lookback(rows, positions))
    return out.select(
        "device_id", "ts", "e", "n", "h", "lookback_ts", "d_e", "d_n", "d_h", "disp3d", "disp2d", "azimuth"
    )


def device_time_bounds(positions: DataFrame) -> DataFrame:
    return positions.groupBy("device_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.to_date("ts")).alias("days"),
    )


def daily_counts(positions: DataFrame) -> DataFrame:
    return positions.groupBy("device_id", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))


def daily_trimmed_mean(positions: DataFrame, trim: int = TRIM) -> DataFrame:
    """Per device and calendar day: row count and each axis's trimmed mean."""
    by_day = positions.select("device_id", F.to_date("ts").alias("day"), *COORDS)
    return trimmed_means(by_day, ["device_id", "day"], COORDS, trim, rows="rows")


def previous_data_day(positions: DataFrame) -> DataFrame:
    """For each device-day with data, the latest earlier day with data (not necessarily yesterday)."""
    counts = daily_counts(positions)
    per_device = Window.partitionBy("device_id").orderBy("day")
    return counts.select(
        "device_id",
        "day",
        F.lag("day").over(per_device).alias("previous_day"),
        F.lag("rows").over(per_device).alias("previous_rows"),
    ).withColumn("gap_days", F.date_diff("day", "previous_day").cast("int"))


def total_displacement(positions: DataFrame) -> DataFrame:
    """Distance in millimetres between each device's newest and first-ever position."""
    pos = positions_of(positions)
    last = pick_newest(pos, ["device_id"], "ts", TIES, ["ts", *COORDS])
    first = pick_oldest(pos, ["device_id"], "ts", TIES, ["ts", *COORDS])
    j = last.alias("l").join(first.alias("f"), "device_id")
    total = displacement_mm(
        F.col("l.e") - F.col("f.e"), F.col("l.n") - F.col("f.n"), F.col("l.h") - F.col("f.h")
    )
    return j.select(
        "device_id", F.col("f.ts").alias("first_ts"), F.col("l.ts").alias("last_ts"), total.alias("total")
    )


def _with_total(rows: DataFrame, positions: DataFrame) -> DataFrame:
    first = pick_oldest(positions_of(positions), ["device_id"], "ts", TIES, ["ts", *COORDS]).select(
        "device_id", F.struct("e", "n", "h").alias("first")
    )
    total = displacement_mm(
        F.col("e") - F.col("first.e"), F.col("n") - F.col("first.n"), F.col("h") - F.col("first.h")
    )
    return rows.join(first, "device_id", "left").withColumn("total", total).drop("first")


def _with_daily(rows: DataFrame, previous_days: DataFrame, means: DataFrame) -> DataFrame:
    """Attach daily_day (latest earlier data day than the row's date) and its trimmed means."""
    prev = previous_days.select(
        "device_id", F.col("day").alias("_day"), F.col("previous_day").alias("daily_day")
    )
    m = means.select(
        "device_id",
        F.col("day").alias("daily_day"),
        F.col("mean_e").alias("daily_e"),
        F.col("mean_n").alias("daily_n"),
        F.col("mean_h").alias("daily_h"),
    )
    return (
        rows.withColumn("_day", F.to_date("ts"))
        .join(prev, ["device_id", "_day"], "left")
        .drop("_day")
        .join(m, ["device_id", "daily_day"], "left")
    )


SUMMARY_COLUMNS = [
    "device_id", "ts", "e", "n", "h", "lookback_ts", "d_e", "d_n", "d_h", "azimuth",
    "disp3d", "disp2d", "total", "daily_day", "daily_e", "daily_n", "daily_h",
]


def daily_extremes(positions: DataFrame) -> DataFrame:
    """Per (device, day): the day's newest and oldest position (structs ts, e, n, h).

    A partial aggregate, so a hot device-day is combined map-side. Two such
    tables over disjoint rows combine with ``merge_daily_extremes``.
    """
    pos = positions_of(positions).withColumn("day", F.to_date("ts"))
    row = F.struct("ts", *COORDS)
    return pos.groupBy("device_id", "day").agg(
        F.max_by(row, newest_key("ts", TIES)).alias("last"),
        F.min_by(row, oldest_key("ts", TIES)).alias("first"),
    )


def merge_daily_extremes(days: DataFrame) -> DataFrame:
    """Combine several daily-extremes tables (already unioned) into one row per (device, day)."""
    return days.groupBy("device_id", "day").agg(
        F.max_by("last", newest_key("last.ts", [f"last.{c}" for c in TIES])).alias("last"),
        F.min_by("first", oldest_key("first.ts", [f"first.{c}" for c in TIES])).alias("first"),
    )


def summary_from_days(
    days: DataFrame, read_days: Callable[[DataFrame], DataFrame], trim: int = TRIM
) -> DataFrame:
    """The latest summary from a daily-extremes table and a reader of whole device-days.

    ``read_days(needed)`` returns the positions (device_id, ts, e, n, h, day) of
    the (device_id, day) pairs in ``needed``. Each device needs at most two
    days: the lookback's target day and the previous data day.
    """
    ends = days.groupBy("device_id").agg(
        F.max_by("last", newest_key("last.ts", [f"last.{c}" for c in TIES])).alias("newest"),
        F.min_by("first", oldest_key("first.ts", [f"first.{c}" for c in TIES])).alias("first"),
    )
    newest = ends.select(
        "device_id", "newest.*", "first", hours_ago(F.col("newest.ts"), LOOKBACK_HOURS).alias("_target")
    ).withColumn("_target_day", F.to_date("_target"))
    # per device: the latest data day before the newest's date, and the newest row of the
    # latest data day before the lookback's target day
    before = days.join(newest.select("device_id", "ts", "_target_day"), "device_id")
    earlier = F.col("day") < F.col("_target_day")
    marks = before.groupBy("device_id").agg(
        F.max(F.when(F.col("day") < F.to_date("ts"), F.col("day"))).alias("daily_day"),
        F.max_by(F.when(earlier, F.col("last")), F.when(earlier, F.col("day"))).alias("_lb_earlier"),
    )
    plan = materialize(newest.join(marks, "device_id", "left"), "gnss-summary-devices")
    needed = (
        plan.select("device_id", F.col("_target_day").alias("day"))
        .unionByName(plan.select("device_id", F.col("daily_day").alias("day")).where(F.col("day").isNotNull()))
        .distinct()
    )
    subset = materialize(
        read_days(needed).select("device_id", "ts", *COORDS, "day").join(needed, ["device_id", "day"], "left_semi"),
        "gnss-summary-days",
    )
    row = F.struct("ts", *COORDS)
    in_day = (
        subset.join(plan.select("device_id", "_target", "_target_day"), "device_id")
        .where((F.col("day") == F.col("_target_day")) & (F.col("ts") <= F.col("_target")))
        .groupBy("device_id")
        .agg(F.max_by(row, newest_key("ts", TIES)).alias("_lb_in_day"))
    )
    daily_rows = subset.join(plan.select("device_id", F.col("daily_day").alias("day")), ["device_id", "day"], "left_semi")
    means = trimmed_means(daily_rows, ["device_id", "day"], COORDS, trim).select(
        "device_id",
        F.col("day").alias("daily_day"),
        F.col("mean_e").alias("daily_e"),
        F.col("mean_n").alias("daily_n"),
        F.col("mean_h").alias("daily_h"),
    )
    total = displacement_mm(
        F.col("e") - F.col("first.e"), F.col("n") - F.col("first.n"), F.col("h") - F.col("first.h")
    )
    out = (
        plan.join(in_day, "device_id", "left")
        .withColumn("lb", F.coalesce("_lb_in_day", "_lb_earlier"))
        .withColumn("total", total)
        .join(means, ["device_id", "daily_day"], "left")
    )
    return add_movement(out).select(*SUMMARY_COLUMNS)


def latest_summary(positions: DataFrame, trim: int = TRIM) -> DataFrame:
    """Per device: newest position, 24-hour movement, total distance and previous-day means.

    The positions are read twice, whatever their size: once for the daily
    extremes (landed, one row per device-day), and once filtered to the two
    device-days each device still needs (see ``summary_from_days``).
    """
    pos = positions_of(positions).withColumn("day", F.to_date("ts"))
    days = materialize(daily_extremes(pos), "gnss-summary-daily")
    return summary_from_days(days, lambda needed: pos.join(needed, ["device_id", "day"], "left_semi"), trim)


def row_summaries(positions: DataFrame, trim: int = TRIM, rows: DataFrame | None = None) -> DataFrame:
    """The summary measures of each position in ``rows`` (default: every distinct one), as if it were the newest.

    Extra columns of ``rows`` are kept.
    """
    pos = positions_of(positions)
    probes = distinct_positions(pos) if rows is None else rows
    extra = [c for c in probes.columns if c not in ("device_id", "ts", *COORDS)]
    rows = add_movement(with_lookback(probes, pos))
    rows = _with_total(rows, pos)
    rows = _with_daily(rows, previous_data_day(pos), daily_trimmed_mean(pos, trim))
    return rows.select(*SUMMARY_COLUMNS, *extra)


def packed_value(summary_present, lookback_present) -> F.Column:
    """Ten space-separated fields, or '' without a lookback row, NULL without positions or a daily mean."""
    fields = [
        fmt3(F.col("e")), fmt3(F.col("n")), fmt3(F.col("h")), F.col("azimuth").cast("string"),
        fmt3(F.col("disp3d")), fmt3(F.col("disp2d")), fmt3(F.col("total")),
        fmt3(F.col("daily_e")), fmt3(F.col("daily_n")), fmt3(F.col("daily_h")),
    ]
    return (
        F.when(~summary_present, F.lit(None).cast("string"))
        .when(~lookback_present, F.lit(""))
        .otherwise(pack_fields(fields))
    )


# Directions along which group widths bound the spread from below: the three axes, six
# face diagonals and four body diagonals of a cube (normalised where used).
SPREAD_DIRECTIONS = (
    (1, 0, 0), (0, 1, 0), (0, 0, 1),
    (1, 1, 0), (1, -1, 0), (1, 0, 1), (1, 0, -1), (0, 1, 1), (0, 1, -1),
    (1, 1, 1), (1, 1, -1), (1, -1, 1), (-1, 1, 1),
)


def _dist(a: F.Column, b: F.Column) -> F.Column:
    return F.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]) + (a[2] - b[2]) * (a[2] - b[2]))


def largest_spread(points: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the largest distance between two of its points (columns e, n, h), exactly.

    One partial aggregate gives each group's bounding box and its width along
    fixed directions (largest minus smallest projection); no width exceeds the
    largest distance, so the widest one is a lower bound L. A point can only be
    the end of a longer pair if its farthest bounding-box corner lies further
    than L, so only such points are paired, through an equi-join on the keys.
    The answer is exact; unless the points lie evenly on a sphere, almost all
    of them are pruned.
    """
    pt = F.array(*[F.col(c) for c in COORDS])
    widths = []
    aggs = [F.min(c).alias(f"_min_{c}") for c in COORDS] + [F.max(c).alias(f"_max_{c}") for c in COORDS]
    for i, (a, b, c) in enumerate(SPREAD_DIRECTIONS):
        proj = F.col("e") * a + F.col("n") * b + F.col("h") * c
        aggs += [F.max(proj).alias(f"_hi{i}"), F.min(proj).alias(f"_lo{i}")]
        widths.append((F.col(f"_hi{i}") - F.col(f"_lo{i}")) / F.lit(math.sqrt(a * a + b * b + c * c)))
    stats = points.groupBy(*keys).agg(*aggs).select(
        *keys, *[f"_min_{c}" for c in COORDS], *[f"_max_{c}" for c in COORDS], F.greatest(*widths).alias("_lower")
    )

    def far(c: str) -> F.Column:
        return F.greatest(F.abs(F.col(c) - F.col(f"_min_{c}")), F.abs(F.col(c) - F.col(f"_max_{c}")))

    corner = F.sqrt(far("e") * far("e") + far("n") * far("n") + far("h") * far("h"))
    # keep a point whose bound reaches L (not only exceeds it), so rounding can never prune the true pair
    survivors = points.join(stats, keys).where(corner >= F.col("_lower") * (1 - 1e-12)).select(*keys, pt.alias("_p"))
    pairs = survivors.alias("a").join(survivors.alias("b"), keys).select(
        *keys, _dist(F.col("a._p"), F.col("b._p")).alias("_d")
    )
    paired = pairs.groupBy(*keys).agg(F.max("_d").alias("_paired"))
    return stats.join(paired, keys, "left").select(
        *keys, F.greatest(F.col("_lower"), F.coalesce(F.col("_paired"), F.lit(0.0))).alias("spread")
    )


def conflicting_epochs(positions: DataFrame) -> DataFrame:
    """Device times reported more than once, with copies, variants and their largest 3D spread."""
    pos = positions_of(positions)
    per_key = pos.groupBy("device_id", "ts").agg(F.count(F.lit(1)).alias("copies"))
    repeated = per_key.where(F.col("copies") > 1)
    # distinct triples of the repeated keys (exact repeats collapse map-side)
    triples = materialize(
        pos.join(repeated.select("device_id", "ts"), ["device_id", "ts"], "left_semi").distinct(), "gnss-repeated-epochs"
    )
    variants = triples.groupBy("device_id", "ts").agg(F.count(F.lit(1)).alias("variants"))
    full = triples.where(F.col("e").isNotNull() & F.col("n").isNotNull() & F.col("h").isNotNull())
    spread = largest_spread(full, ["device_id", "ts"]).select(
        "device_id", "ts", F.round(F.col("spread") * 1000.0, 3).alias("spread_mm")
    )
    return (
        repeated.join(variants, ["device_id", "ts"])
        .join(spread, ["device_id", "ts"], "left")
        .select("device_id", "ts", "copies", "variants", F.coalesce("spread_mm", F.lit(0.0)).alias("spread_mm"))
    )


def replay_slots(positions: DataFrame, first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS) -> DataFrame:
    """For every run of the span, each device's newest position at that run and its 24-hour movement.

    Positions are first reduced to the newest per (device, run), the only rows a
    run can carry, so the lookback is computed for at most devices x runs rows.
    """
    pos = positions_of(positions)
    survivors = newest_per_run(pos, ["device_id"], "ts", TIES, first_run, runs)
    history = add_movement(with_lookback(survivors, pos))
    carried = carry_forward(history, ["device_id"], "ts", TIES, first_run, runs)
    return carried.select(
        "device_id", "slot", F.col("ts").alias("source_ts"), "lookback_ts", "d_e", "d_n", "d_h", "disp3d", "azimuth"
    )


def select_gnss_sensors(config: DataFrame) -> DataFrame:
    """Config rows the GNSS feed writes: enabled exactly 'Y' and type exactly 'GPSForecast3db'."""
    return config.where((F.col("enabled") == "Y") & (F.col("sensor_type") == GNSS_TYPE))


def results_rows(config: DataFrame, positions: DataFrame, run_time: _dt.datetime, trim: int = TRIM) -> DataFrame:
    """The GNSS feed's result rows for one run: one per selected sensor key."""
    summary = latest_summary(positions, trim).withColumn("_present", F.lit(True))
    sensors = feed_rows.distinct_keys(select_gnss_sensors(config))
    joined = sensors.join(summary, "device_id", "left")
    value = packed_value(F.col("_present").isNotNull(), F.col("lookback_ts").isNotNull())
    return feed_rows.result_rows(joined, value, FEED_GNSS, F.col("ts"), run_time)


def replay_rows(
    config: DataFrame, positions: DataFrame, first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS,
    trim: int = TRIM,
) -> DataFrame:
    """The GNSS feed's result rows for every run of the span, as if positions arrived on time.

    Measures are computed only for each device's newest position per run.
    """
    pos = positions_of(positions)
    survivors = newest_per_run(pos, ["device_id"], "ts", TIES, first_run, runs)
    summaries = row_summaries(pos, trim, survivors)
    carried = carry_forward(summaries, ["device_id"], "ts", TIES, first_run, runs).withColumn(
        "_present", F.lit(True)
    )
    value = packed_value(F.col("_present").isNotNull(), F.col("lookback_ts").isNotNull())
    per_device = carried.select("device_id", "run_k", value.alias("value"), "ts")
    grid = feed_rows.run_grid(feed_rows.distinct_keys(select_gnss_sensors(config)), first_run, runs)
    joined = grid.join(per_device, ["device_id", "run_k"], "left")
    return feed_rows.result_rows(joined, F.col("value"), FEED_GNSS, F.col("ts"), F.col("run_time"))


def results_replay(
    config: DataFrame, positions: DataFrame, first_run: _dt.datetime = DEFAULT_FIRST_RUN, runs: int = DEFAULT_RUNS,
    trim: int = TRIM,
) -> DataFrame:
    """Value and source time of the rows of ``replay_rows``."""
    return replay_rows(config, positions, first_run, runs, trim).select(*feed_rows.REPLAY_COLUMNS)


def velocity_trend(positions: DataFrame) -> DataFrame:
    """Per device, the slopes in millimetres per day of the lines through its daily trimmed means.

    Days weigh equally, and gaps between them keep their length. Devices need
    two days on which all three axes have a mean.
    """
    axes = ["e", "n", "h"]
    daily = daily_trimmed_mean(positions).dropna(subset=[f"mean_{a}" for a in axes])
    date = F.date_diff("day", F.lit("2000-01-01").cast("date"))
    slopes = [(F.regr_slope(f"mean_{a}", date) * 1000).alias(f"v_{a}") for a in axes]
    span = [F.count(F.lit(1)).alias("days"), F.min("day").alias("first_day"), F.max("day").alias("last_day")]
    return daily.groupBy("device_id").agg(*span, *slopes).where("days > 1")


# ---- entry points over a table folder -------------------------------------------------------


def q_latest_summary(spark: SparkSession, root: str) -> DataFrame:
    return latest_summary(read_table(spark, root, "gnss_positions"))


def q_total_displacement(spark: SparkSession, root: str) -> DataFrame:
    return total_displacement(read_table(spark, root, "gnss_positions"))


def q_daily_trimmed_mean(spark: SparkSession, root: str) -> DataFrame:
    return daily_trimmed_mean(read_table(spark, root, "gnss_positions"))


def q_velocity_trend(spark: SparkSession, root: str) -> DataFrame:
    return velocity_trend(read_table(spark, root, "gnss_positions"))


def q_movement_history(spark: SparkSession, root: str) -> DataFrame:
    return movement_history(read_table(spark, root, "gnss_positions"))


def q_device_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return device_time_bounds(read_table(spark, root, "gnss_positions"))


def q_previous_data_day(spark: SparkSession, root: str) -> DataFrame:
    return previous_data_day(read_table(spark, root, "gnss_positions"))


def q_conflicting_epochs(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_epochs(read_table(spark, root, "gnss_positions"))


def q_replay_slots(spark: SparkSession, root: str) -> DataFrame:
    return replay_slots(read_table(spark, root, "gnss_positions"))


def q_results_replay(spark: SparkSession, root: str) -> DataFrame:
    return results_replay(read_table(spark, root, "sensor_config"), read_table(spark, root, "gnss_positions"))
