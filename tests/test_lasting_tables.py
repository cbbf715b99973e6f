"""Tables that later runs go on from or replace, the CSV folder reader, and
values that must not stop a job. All logs and frames are made up for the tests."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sortie.operators import cleaning, missions, runs
from sortie.plans import cleaning as cleaning_plans
from sortie.plans import log_folder
from sortie.plans import manifest as manifest_plans
from sortie.plans import triage as triage_plans
from sortie.schema import FRAMES_SCHEMA, LOGGER_COLUMNS, MANIFEST_SCHEMA
from sortie.sources import csv_folder, tables


def frames(spark, rows: list[dict]):
    defaults = {"flight_id": 1, "vehicle_id": 7, "ErrRP": 0.1, "abAccX": 3.0, "abAccY": 4.0, "abAccZ": 0.0, "labels": 0}
    rows = [defaults | {"frame_seq": i, "received_at": datetime(2026, 3, 8, 1)} | r for i, r in enumerate(rows, 1)]
    return spark.createDataFrame([tuple(r.get(c) for c in FRAMES_SCHEMA.names) for r in rows], FRAMES_SCHEMA)


def test_a_second_write_replaces_the_first(spark, tmp_path):
    where = str(tmp_path / "table")
    paths = [tables.write_table(spark.range(n), where) for n in (3, 4, 5)]
    assert tables.read_result(spark, where).count() == 5
    assert tables.latest_snapshot(spark, where) == paths[-1]
    assert [r.path for r in tables.old_snapshots(spark, where).collect()] == paths[1::-1]
    assert spark.read.parquet(paths[1]).count() == 4  # for those who still read it
    assert not (tmp_path / "table" / paths[0].rsplit("/", 1)[1]).exists()


def test_sanitize_export_replaces_its_output(spark):
    folder = data_dir("odd")
    first, second = (cleaning_plans.run_sanitize_export(spark, folder) for _ in range(2))
    where = second["table"].rsplit("/", 1)[0]
    assert first["table"].rsplit("/", 1)[0] == where and tables.latest_snapshot(spark, where) == second["table"]
    assert second["exported_rows"] == tables.read_result(spark, where).count() == first["exported_rows"]


def test_incremental_sanitize_redoes_flights_with_new_frames(spark, tmp_path):
    data, out = str(tmp_path), str(tmp_path / "out")
    steps = [{"flight_id": f, "frame_seq": i, "timestamp": i * 50_000.0} for f in range(6) for i in range(1, 9)]
    frames(spark, steps).write.parquet(tables.table_path(data, "telemetry_frames"))
    assert cleaning_plans.run_incremental_sanitize(spark, data, out, batches=4, max_batches=1) == 1
    cleaning_plans.run_incremental_sanitize(spark, data, out, batches=4)
    assert cleaning_plans.run_incremental_sanitize(spark, data, out, batches=4) == 0
    late = [{"flight_id": 2, "frame_seq": 9, "timestamp": 425_000.0}]
    frames(spark, late).write.mode("append").parquet(tables.table_path(data, "telemetry_frames"))
    assert cleaning_plans.run_incremental_sanitize(spark, data, out, batches=4) == 1
    got = sorted((r.flight_id, r.frame_seq) for r in cleaning_plans.read_incremental(spark, out).collect())
    assert got == sorted((s["flight_id"], s["frame_seq"]) for s in steps + late)


def test_uploads_merge_into_the_tables_of_earlier_runs(spark, tmp_path):
    def uploads(*rows):
        full = [(f, 7, "log", "frames", None, 60, version, None, None, datetime(2026, 1, day)) for f, version, day in rows]
        return spark.createDataFrame(full, MANIFEST_SCHEMA)

    catalog, history = str(tmp_path / "catalog"), str(tmp_path / "history")
    for batch in (uploads((1, "a", 1), (2, "a", 1)), uploads((1, "b", 3), (3, "a", 2)), uploads((1, "a", 1))):
        manifest_plans.upsert_catalog(spark, batch, catalog)
        manifest_plans.upsert_history(spark, batch, history)
    assert {(r.flight_id, r.firmware) for r in tables.read_result(spark, catalog).collect()} == {(1, "b"), (2, "a"), (3, "a")}
    versions = {(r.flight_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in tables.read_result(spark, history).collect()}
    assert versions == {(1, 1, 3, False), (1, 3, None, True), (2, 1, None, True), (3, 2, None, True)}


def write_log(path, rows: list[str], header: list[str] = LOGGER_COLUMNS, end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in [",".join(header), *rows]).encode())


def test_log_folder_is_sanitized_file_by_file(spark, tmp_path):
    line = lambda t, label="0", extra="": f"{t},{'1.5,' * 14}{label}{extra}"
    logs = tmp_path / "logs"
    write_log(logs / "flight_12.csv", [line(100_000), line(150_000), line(150_000), "# note", line(700_000), line("", 3), line(750_000, "2.0")])
    write_log(logs / "later" / "13.csv", [line(150_000, "9", ",x"), line(90_000, "", ",y")], [*LOGGER_COLUMNS, "vbat"], "\r\n")
    write_log(logs / "14.csv", [line(1)], LOGGER_COLUMNS[1:])
    write_log(logs / "unnamed.csv", [line(5)])
    (logs / "15.csv").write_text("")
    result = log_folder.run_sanitize_folder(spark, str(logs))
    got = log_folder.read_csv_by_name(spark, result["csv"], log_folder.FOLDER_SCHEMA).collect()
    kept = sorted((r.flight_id or 0, r.timestamp or 0.0, r.operational_status) for r in got)
    assert kept == [
        (0, 5.0, "0_NORMAL_FLIGHT"), (12, 0.0, "3_ACTUATOR_SATURATION"), (12, 100_000.0, "0_NORMAL_FLIGHT"), (12, 150_000.0, "0_NORMAL_FLIGHT"),
        (12, 750_000.0, "2_CRITICAL_OSCILLATION"), (13, 90_000.0, "UNKNOWN_ANOMALY"), (13, 150_000.0, "UNKNOWN_ANOMALY"),
    ]
    assert result["exported_rows"] == len(got) and all(r.total_kinetic_shock_g == pytest.approx(2.5981) for r in got)
    bad = {(r.log.rsplit("/", 1)[1], r.line_no, r.reason) for r in spark.read.parquet(result["quarantine"]).collect()}
    assert bad == {("flight_12.csv", 5, "comment"), ("14.csv", None, "missing_columns:timestamp")}
    again = log_folder.run_sanitize_folder(spark, str(logs))
    assert again["csv"].rsplit("/", 1)[0] == result["csv"].rsplit("/", 1)[0]


def test_lines_of_a_file_read_in_parts_keep_their_numbers(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    lines = [f"{i}," + "x" * (i % 90) for i in range(1, 4_000)]
    for name in ("1.csv", "2.csv"):
        (tmp_path / "logs" / name).write_text("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        read = csv_folder.read_log_folder(spark, str(tmp_path / "logs"), str(tmp_path / "lines"))
        assert read.select("log").distinct().count() == 2
        got = sorted((r.flight_id, r.line_no, r.line) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == [(f, i, line) for f in (1, 2) for i, line in enumerate(lines, 1)]


def test_runs_go_on_across_time_chunks(spark):
    labels = [2] * 300 + [0] * 5 + [1] * 250 + [2] * 40
    rows = frames(spark, [{"timestamp": 50_000.0 * i, "labels": c, "ErrRP": 0.0 if c == 2 else 0.2} for i, c in enumerate(labels)])
    clean = cleaning.enrich(cleaning.sanitize(rows, chunk_ticks=400_000, keep_chunk=True))
    got = sorted((r.start_ts, r.end_ts, r.fault_label, r.record_count) for r in runs.fault_windows(clean).collect())
    assert got == [
        (0.0, 299 * 50_000.0, "Critical Oscillation", 300), (305 * 50_000.0, 554 * 50_000.0, "Attitude Drift", 250),
        (555 * 50_000.0, 594 * 50_000.0, "Critical Oscillation", 40),
    ]
    assert sorted((r.start_ts, r.frames, r.freeze_labelled) for r in runs.frozen_windows(clean).collect()) == [(0.0, 300, 0), (555 * 50_000.0, 40, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_triage_agrees_with_the_triage_of_decoded_frames(spark, scale):
    folder = data_dir(scale)
    columns = ["flight_id", "avg_err", "elevated_drift", "max_shock", "critical_trauma", "total_anomalous_seconds"]
    intake = triage_plans.intake_triage(spark, folder)
    rows = lambda df: {r.flight_id: (pytest.approx(r.avg_err), *r[2:]) for r in df.select(*columns).collect()}
    decoded, expected = rows(intake.where("source = 'frames' and max_shock is not null")), rows(triage_plans.triage_refresh(spark, folder).where("max_shock is not null"))
    assert decoded == expected
    logs = intake.where("source = 'csv'")
    assert logs.count() and logs.where("validated_records > raw_records or validated_records < 1").count() == 0


def test_mission_plans_against_logged_time(spark):
    plan = spark.createDataFrame(
        [(1, 1, " TakeOff ", 10, 0.0), (1, 1, " TakeOff ", 10, 0.0), (1, 2, "Cruise", 20, math.nan), (1, 3, "landing", None, None), (2, 1, None, 5, 1e6), (2, 2, "hover", 5, 1e6), (3, 1, "climb", 7, None)],
        "flight_id long, leg_no long, phase string, planned_s long, started_tick double",
    )
    ticks = spark.createDataFrame([(1, 0.0), (1, 15e6), (1, math.nan), (1, None), (2, 3e6), (2, 14e6), (9, 1.0)], "flight_id long, timestamp double")
    got = {r.flight_id: tuple(r)[1:] for r in missions.plan_check(plan, ticks).collect()}
    assert got == {1: (3, 1, None, 15.0, None, "cruise"), 2: (2, 2, 10, 11.0, 1.0, None), 3: (1, 0, 7, None, None, "climb")}
    rows = frames(spark, [{"flight_id": 2, "timestamp": t} for t in (5e5, 1e6, 2e6)])
    placed = {r.timestamp: r.leg and r.leg.leg_no for r in missions.with_leg(rows.select("flight_id", "timestamp"), plan).collect()}
    assert placed == {5e5: None, 1e6: 2, 2e6: 2}
    assert missions.with_leg(rows.where(F.lit(False)).select("flight_id", "timestamp"), plan).count() == 0
