"""Evenly spaced signals from unevenly logged frames, and how strongly a vehicle's
body oscillates at each frequency."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortie.config import CHUNK_TICKS, MAX_GAP_TICKS, TICKS_PER_SECOND
from sortie.functions.expressions import nan_to_null
from sortie.schema import SENSOR_COLUMNS

GRID_TICKS = 50_000
ANGLES = ("DesYaw", "Yaw")
AXES = ("abGyrX", "abGyrY", "abGyrZ")
BLOCK = 64


def _turned(angle: Column) -> Column:
    """An angle in [0, 360)."""
    within = F.pmod(angle, F.lit(360.0))
    # A tiny negative angle rounds up to a whole turn.
    return F.when(within >= F.lit(360.0), F.lit(0.0)).otherwise(within)


def _between(name: str, tick: Column, max_gap: int) -> Column:
    """The value at ``tick`` from the points around it, ``_b_`` before and ``_a_`` at
    or after."""
    before, after = F.col(f"_b_{name}"), F.col(f"_a_{name}")
    share = (tick - before["ts"]) / (after["ts"] - before["ts"])
    step = after["v"] - before["v"]
    if name in ANGLES:  # the shorter way round, upwards if both are equally long
        step = F.lit(180.0) - F.pmod(F.lit(180.0) - step, F.lit(360.0))
    value = F.when(after["ts"] == tick, after["v"]).when(after["ts"] - before["ts"] < F.lit(max_gap), before["v"] + step * share)
    return _turned(value) if name in ANGLES else value


def resample(clean: DataFrame, grid_ticks: int = GRID_TICKS, max_gap: int = MAX_GAP_TICKS, chunk_ticks: int = CHUNK_TICKS) -> DataFrame:
    """Clean frames on an even grid of ticks, each sensor column by itself.

    A column runs linearly between neighbouring values less than ``max_gap`` apart
    (angles the shorter way) and is NULL elsewhere. ``labels`` come from the latest
    frame at or before the tick. Ticks without any value are absent.

    What a tick needs lies within ``max_gap`` of it, so each chunk of a flight is
    resampled alone, with copies of the frames just outside its borders.
    """
    ts = F.col("timestamp")
    chunk = lambda t: F.floor(t / F.lit(float(chunk_ticks)))
    near = F.array_distinct(F.array(chunk(ts - F.lit(max_gap)), chunk(ts), chunk(ts + F.lit(max_gap))))
    frames = clean.select("flight_id", "timestamp", "labels", *SENSOR_COLUMNS, F.explode(near).alias("_chunk"))

    order = Window.partitionBy("flight_id", "_chunk").orderBy("timestamp")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rangeBetween(0, max_gap)
    points = {c: F.when(nan_to_null(c).isNotNull(), F.struct(ts.alias("ts"), F.col(c).alias("v"))) for c in SENSOR_COLUMNS}
    around = frames.select(
        "flight_id", "_chunk", "timestamp", "labels", F.lag(F.struct("timestamp", "labels")).over(order).alias("_last"),
        *[F.last(p, ignorenulls=True).over(earlier).alias(f"_b_{c}") for c, p in points.items()],
        *[F.first(p, ignorenulls=True).over(later).alias(f"_a_{c}") for c, p in points.items()],
    )

    # Each frame answers for the ticks after the frame before it, up to its own.
    number = lambda t: F.floor(t / F.lit(float(grid_ticks)))
    joined = F.coalesce(ts - F.col("_last.timestamp") < F.lit(max_gap), F.lit(False))
    first = F.when(joined, number(F.col("_last.timestamp")) + F.lit(1)).otherwise(F.ceil(ts / F.lit(float(grid_ticks))))
    around = around.withColumn("_first", first).where(F.col("_first") <= number(ts))
    tick, grid = F.col("tick"), F.lit(grid_ticks).cast("long")
    ticks = around.withColumn("tick", F.explode(F.sequence(F.col("_first") * grid, number(ts) * grid, grid))).where(chunk(tick) == F.col("_chunk"))
    return ticks.select(
        "flight_id", "tick", *[_between(c, tick, max_gap).alias(c) for c in SENSOR_COLUMNS],
        F.when(tick == ts, F.col("labels")).otherwise(F.col("_last.labels")).alias("labels"),
    ).where(F.coalesce(*SENSOR_COLUMNS).isNotNull())


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _powers(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
    """Per block of three axes, the summed power at each frequency but zero."""
    total = 0.0
    for axis in (x, y, z):
        values = np.array(axis.tolist(), dtype=float).reshape(len(axis), -1)
        # Without its mean the signal has no large constant part to round against.
        values -= values.mean(axis=1, keepdims=True)
        total = total + np.abs(np.fft.rfft(values)[:, 1:]) ** 2 / values.shape[1]
    return pd.Series(list(total), dtype=object)


def oscillation_spectrum(even: DataFrame, vehicles: DataFrame, grid_ticks: int = GRID_TICKS) -> DataFrame:
    """Per vehicle and frequency, the mean power of the three body rates over all
    whole blocks of 64 ticks of :func:`resample`. ``vehicles`` names each flight's
    vehicle. A block misses none of its ticks and none of its rates."""
    whole = F.lit(True)
    for axis in AXES:
        whole = whole & F.col(axis).isNotNull()
    block = F.floor(F.col("tick") / F.lit(float(BLOCK * grid_ticks)))
    blocks = even.where(whole).groupBy("flight_id", block.alias("_block")).agg(F.array_sort(F.collect_list(F.struct("tick", *AXES))).alias("_x"))
    powers = blocks.where(F.size("_x") == F.lit(BLOCK)).select("flight_id", _powers(*[F.col(f"_x.{a}") for a in AXES]).alias("_power"))
    hertz = TICKS_PER_SECOND / (BLOCK * grid_ticks)
    return (
        powers.join(vehicles, "flight_id").select("vehicle_id", F.posexplode("_power").alias("_k", "_p"))
        .groupBy("vehicle_id", "_k").agg(F.count(F.lit(1)).alias("blocks"), F.avg("_p").alias("mean_power"))
        .select("vehicle_id", ((F.col("_k") + F.lit(1)) * F.lit(hertz)).alias("frequency_hz"), "blocks", "mean_power")
    )
