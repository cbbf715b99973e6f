"""Jobs that learn from the fleet's frames. Each stores its features first, in a
fixed order, so that the learner's passes read them instead of cleaning the frames
again, and reruns fit the same model."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import new_run_dir
from sortie.operators import cleaning, learning, runs
from sortie.plans.common import clean, materialize
from sortie.sources.tables import read_frames


_MIN_READS = "spark.sql.files.minPartitionNum"


@contextmanager
def _small_reads(rows: DataFrame) -> Iterator[DataFrame]:
    """Meanwhile a task reads about FRAMES_PER_TASK of the stored ``rows`` at most.
    Spark divides files by size, but a learner holds rows at many times that."""
    spark = rows.sparkSession
    before = spark.conf.get(_MIN_READS, None)
    tasks = -(-rows.count() // cleaning.FRAMES_PER_TASK)
    spark.conf.set(_MIN_READS, str(max(tasks, spark.sparkContext.defaultParallelism)))
    try:
        yield rows
    finally:
        if before is None:
            spark.conf.unset(_MIN_READS)
        else:
            spark.conf.set(_MIN_READS, before)


def _stored(spark: SparkSession, rows: DataFrame, job: str, *order: str) -> DataFrame:
    return materialize(rows.sortWithinPartitions(*order), f"{new_run_dir(spark, job)}/features")


def fault_class_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fault codes predicted from single frames' sensor values, for the frames of
    flights the model has not seen."""
    rows = learning.classifier_rows(clean(spark, data_dir))
    with _small_reads(_stored(spark, rows, "fault_class_classifier", "flight_id", "frame_seq")) as stored:
        return learning.classify_faults(stored)


def unknown_code_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """A likely standard fault class for every clean frame without one."""
    rows = learning.relabel_rows(clean(spark, data_dir), n_frames=read_frames(spark, data_dir).count())
    with _small_reads(_stored(spark, rows, "unknown_code_relabel", "flight_id", "frame_seq")) as stored:
        return learning.relabel_unknown(stored)


def flight_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operating regime of every flight-second of the fleet."""
    seconds = learning.second_measures(clean(spark, data_dir))
    with _small_reads(_stored(spark, seconds, "flight_regime_clusters", "flight_id", "second_bucket")) as stored:
        return learning.flight_regimes(stored)


def fault_onset_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every second of the later flights, how likely a fault begins within the
    next five seconds. Flights are ordered by when their first frame arrived."""
    needed = ["flight_id", "frame_seq", "timestamp", "chunk_id", "second_bucket", "labels", "ErrRP", "total_kinetic_shock_g", "abGyrX", "abGyrY", "abGyrZ"]
    frames = materialize(clean(spark, data_dir).select(*needed), f"{new_run_dir(spark, 'fault_onset_forecast')}/frames")
    rows = learning.onset_rows(learning.second_measures(frames), runs.fault_windows(frames))
    arrivals = read_frames(spark, data_dir, with_received_at=True).groupBy("flight_id").agg(F.min("received_at").alias("arrived_at"))
    with _small_reads(_stored(spark, rows, "fault_onset_forecast", "flight_id", "second_bucket")) as stored:
        return learning.forecast_onsets(stored, arrivals)
