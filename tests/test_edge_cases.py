"""Edge cases on small frames and log lines made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from sortie.operators import cleaning
from sortie.operators.missions import with_leg
from sortie.operators.statistics import sigma_clip
from sortie.plans import triage
from sortie.schema import LOGGER_COLUMNS
from sortie.sources import csv_logs


def test_fleet_seconds_are_the_sum_over_flights(spark):
    folder = data_dir("sf0.001")
    fleet = triage.fleet_kpi_entry(spark, folder).first()["total_anomalous_seconds"]
    assert fleet == triage.anomalous_seconds(spark, folder).agg(F.sum("total_anomalous_seconds")).first()[0]


def test_equal_values_survive_clipping(spark):
    values = spark.createDataFrame([(1, 0.1)] * 3 + [(2, 1.0)] * 20 + [(2, 90.0)], "vehicle_id long, x double")
    got = {r["vehicle_id"]: (r["baseline_mean"], r["baseline_sd"], r["kept_values"]) for r in sigma_clip(values).collect()}
    assert got == {1: (0.1, 0.0, 3), 2: (1.0, 0.0, 20)}


def test_every_log_line_is_parsed_or_set_aside(spark):
    header = ",".join(LOGGER_COLUMNS)
    numbers = ",".join(["1"] * (len(LOGGER_COLUMNS) - 1))
    lines = [
        (1, 1, header), (1, 2, f"{numbers},2"), (1, 3, f"{numbers},{'9' * 20}"), (1, 4, f"{numbers},2\r\r"), (1, 5, f"{numbers},2\r"),
        (2, 2, f"{numbers},2"),
    ]
    checked, rejected = csv_logs.check_lines(spark.createDataFrame(lines, "flight_id long, line_no long, line string"))
    assert {r["line_no"]: r["reason"] for r in checked.collect()} == {2: None, 3: "unparsable_field", 4: "unparsable_field", 5: None}
    assert [(r["flight_id"], r["reason"]) for r in rejected.collect()] == [(2, "missing_header")]


def test_more_frames_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "FRAMES_PER_TASK", 1_000, raising=False)
    frames = spark.range(40_000).select(
        (F.col("id") % 40).alias("flight_id"), F.col("id").alias("frame_seq"), (F.col("id") * 50_000.0).alias("timestamp")
    )
    plans = spark.createDataFrame([(1, 1, "climb", 9.0, 0.0)], "flight_id long, leg_no long, phase string, planned_s double, started_tick double")
    for name, df in {"order": cleaning.frame_deltas(frames), "copies": cleaning.distinct_frames(frames), "legs": with_leg(frames, plans)}.items():
        sizes = [r["count"] for r in df.withColumn("task", F.spark_partition_id()).groupBy("task").count().collect()]
        assert sum(sizes) == 40_000 and max(sizes) < 3_000, name
