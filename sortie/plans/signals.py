"""Signal jobs: flights on an even time grid, and oscillation by frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import new_run_dir
from sortie.operators import signals
from sortie.plans.common import clean, materialize


def uniform_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight at an even 20 Hz, written as a table and read back."""
    return materialize(signals.resample(clean(spark, data_dir)), f"{new_run_dir(spark, 'uniform_resample')}/even")


def oscillation_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each vehicle's body rates oscillate at each frequency, to find
    airframes whose control loop is close to instability."""
    frames = clean(spark, data_dir)
    vehicles = frames.groupBy("flight_id").agg(F.min("vehicle_id").alias("vehicle_id"))
    return signals.oscillation_spectrum(signals.resample(frames), vehicles)
