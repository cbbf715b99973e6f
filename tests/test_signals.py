"""Resampling across chunk borders, and angles that pass north."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from conftest import data_dir
from sortie.operators import signals
from sortie.plans.common import clean
from sortie.schema import SENSOR_COLUMNS


def test_chunk_borders_leave_no_trace(spark):
    frames = clean(spark, data_dir("odd")).cache()
    whole, cut = (rows_of([tuple(r) for r in signals.resample(frames, chunk_ticks=c).collect()]) for c in (10**12, 700_000))
    assert whole
    assert_same_rows(cut, whole)
    frames.unpersist()


def _frames(spark, rows):
    """Frames of one flight with a yaw and a roll, other sensors missing."""
    df = spark.createDataFrame(rows, "timestamp double, Yaw double, Roll double, labels long").withColumn("flight_id", F.lit(1).cast("long"))
    return df.withColumns({c: F.lit(None).cast("double") for c in SENSOR_COLUMNS if c not in ("Yaw", "Roll")})


def test_angles_turn_the_shorter_way(spark):
    rows = [(0.0, 350.0, 350.0, 0), (100_000.0, 10.0, 10.0, 1), (200_000.0, 190.0, float("nan"), None), (700_000.0, -90.0, 1.0, 2)]
    got = {r.tick: (r.Yaw, r.Roll, r.labels) for r in signals.resample(_frames(spark, rows)).collect()}
    # A half turn goes upwards; 500,000 ticks without a value are not bridged.
    assert got == {
        0: (350.0, 350.0, 0), 50_000: (0.0, 180.0, 0), 100_000: (10.0, 10.0, 1),
        150_000: (100.0, None, 1), 200_000: (190.0, None, None), 700_000: (270.0, 1.0, 2),
    }


def test_a_pure_tone_has_one_frequency(spark):
    # Two and a half hertz is the eighth frequency; one block of another flight lacks a tick.
    tone = F.sin(F.col("tick") / 1e6 * 2.5 * 2 * 3.141592653589793) + 5.0
    even = spark.range(0, 256).select((F.col("id") % 128 * 50_000).alias("tick"), F.floor(F.col("id") / 128).alias("flight_id"))
    even = even.where("not (flight_id = 1 and tick = 3250000)").withColumns({a: tone for a in signals.AXES})
    vehicles = spark.createDataFrame([(0, 7), (1, 7)], "flight_id long, vehicle_id long")
    got = {r.frequency_hz: r for r in signals.oscillation_spectrum(even, vehicles).collect()}
    assert len(got) == 32 and {r.blocks for r in got.values()} == {3}
    assert abs(got[2.5].mean_power - 3 * 16) < 1e-6
    assert max(r.mean_power for f, r in got.items() if f != 2.5) < 1e-6
