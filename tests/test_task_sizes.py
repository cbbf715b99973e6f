"""Jobs over large frame tables put a bounded number of frames in a task. The
frames are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sortie.operators import cleaning, statistics
from sortie.plans import audit, fleet, learning, manifest, triage
from sortie.plans import cleaning as cleaning_jobs
from sortie.plans.common import clean
from sortie.schema import FRAMES_SCHEMA, MANIFEST_SCHEMA

FRAMES, FLIGHTS = 8_000, 40


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder whose flights log one frame every 50 ms."""
    path = str(tmp_path_factory.mktemp("frames"))
    n = F.col("id")
    known = {"flight_id": n % FLIGHTS, "vehicle_id": n % FLIGHTS, "frame_seq": n, "timestamp": F.floor(n / FLIGHTS) * 50_000.0, "labels": n % 5, "received_at": F.lit("2024-05-01").cast("timestamp_ntz")}
    columns = [known.get(f.name, F.lit(0.5)).cast(f.dataType).alias(f.name) for f in FRAMES_SCHEMA]
    spark.range(FRAMES).select(*columns).write.parquet(f"{path}/telemetry_frames.parquet")
    spark.createDataFrame([], MANIFEST_SCHEMA).write.parquet(f"{path}/flight_logs.parquet")
    return path


def normal_errors(spark, folder):
    """The values that sigma_clipped_error_baseline stores and then clips."""
    return statistics.normal_error_values(clean(spark, folder))


@pytest.mark.parametrize(
    "job",
    [
        fleet.critical_trauma_events,
        fleet.shock_zscore_outliers,
        cleaning_jobs.sanitized_preview,
        fleet.approx_shock_quantiles_by_class,
        triage.rank_by_shock,
        fleet.sampled_frames_by_class,
        audit.fault_cards,
        triage.fault_profile,
        normal_errors,
        manifest.hard_landing_crosscheck,
        fleet.vehicle_fault_summary,
        audit.sensor_quality_profile,
        triage.fleet_kpi_entry,
    ],
    ids=lambda job: job.__name__,
)
def test_frames_are_ordered_in_tasks_of_bounded_size(spark, folder, monkeypatch, job):
    monkeypatch.setattr(cleaning, "FRAMES_PER_TASK", FRAMES // 6)
    plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    # A partitioning without a stated number may be merged into fewer, larger tasks.
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan


def test_a_learner_reads_few_rows_in_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "FRAMES_PER_TASK", 500)
    spark.range(0, FRAMES, 1, 16).write.parquet(str(tmp_path / "features"))
    rows, before = spark.read.parquet(str(tmp_path / "features")), spark.conf.get(learning._MIN_READS, None)
    with learning._small_reads(rows) as stored:
        sizes = [r["count"] for r in stored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == FRAMES and max(sizes) <= 1_000
    assert spark.conf.get(learning._MIN_READS, None) == before


def test_frames_without_copies_are_ordered_in_small_tasks_too(spark, folder, monkeypatch):
    monkeypatch.setattr(cleaning, "FRAMES_PER_TASK", FRAMES // 10)
    frames = spark.read.parquet(f"{folder}/telemetry_frames.parquet")
    deltas = cleaning.frame_deltas(frames, dedupe=False, chunk_ticks=1_000_000, rows=FRAMES)
    sizes = [r["count"] for r in deltas.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == FRAMES and max(sizes) < FRAMES // 5
