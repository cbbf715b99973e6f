"""The mission debrief against a leg-by-leg computation in Python over the
sanitized frames."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from conftest import data_dir
from sortie.operators import cleaning
from sortie.plans import ingest, triage
from sortie.schema import FRAMES_SCHEMA, MANIFEST_SCHEMA


def _known(values):
    return [v for v in values if v is not None and not math.isnan(v)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_legs_are_debriefed_over_their_own_frames(spark, scale, tmp_path):
    folder = data_dir(scale)
    paths = triage.run_mission_debrief(spark, folder, str(tmp_path))
    plans = duckdb.execute(f"SELECT DISTINCT ON (flight_id, leg_no) flight_id, leg_no, phase, planned_s, started_tick FROM '{folder}/mission_legs.parquet'").fetchall()
    begun = defaultdict(list)
    for flight, leg, _, _, start in plans:
        if _known([start]):
            begun[flight].append((start, leg))
    sanitized = triage.run_intake_triage(spark, folder)["sanitized"]
    frames = defaultdict(list)
    for r in spark.read.parquet(sanitized).collect():
        legs = [x for x in begun[r.flight_id] if _known([r.timestamp]) and x[0] <= r.timestamp]
        if legs:
            frames[r.flight_id, max(legs)[1]].append(r)
    expected = []
    for flight, leg, phase, planned, _ in plans:
        rows = sorted(frames[flight, leg], key=lambda r: (r.timestamp, r.frame_seq, r.source))
        errors, shocks = _known([r.ErrRP for r in rows]), _known([r.total_kinetic_shock_g for r in rows])
        seconds = {}
        for r in rows:
            seconds.setdefault(math.floor(r.timestamp / 1e6), r.labels)
        error, shock = sum(errors) / len(errors) if errors else None, max(shocks, default=None)
        expected.append((
            flight, leg, phase and phase.strip().lower(), planned, len(rows), (rows[-1].timestamp - rows[0].timestamp) / 1e6 if rows else None,
            error, shock, (error or 0) > 0.05, (shock or 0) > 50, sum(code != 0 for code in seconds.values()),
        ))
    got = [tuple(r) for r in spark.read.parquet(paths["legs"]).collect()]
    assert_same_rows(rows_of(got), rows_of(expected))
    assert spark.read.parquet(paths["plan_check"]).count() == len({p[0] for p in plans})
    assert spark.read.parquet(paths["phases"]).count() > 0


def test_a_debrief_orders_the_frames_once(spark, tmp_path, monkeypatch):
    folder, n = str(tmp_path / "data"), F.col("id")
    # Made up: two flights of ten seconds, a quarter of their frames delivered twice.
    known = {"flight_id": n % 2, "frame_seq": n, "timestamp": F.floor(n / 2) * 50_000.0, "labels": n % 5, "received_at": F.lit("2024-05-01").cast("timestamp_ntz")}
    columns = [known.get(f.name, n / 100).cast(f.dataType).alias(f.name) for f in FRAMES_SCHEMA]
    tables = {
        "telemetry_frames": spark.range(400).union(spark.range(100)).select(*columns),
        "flight_logs": spark.createDataFrame([], MANIFEST_SCHEMA),
        "log_lines": spark.createDataFrame([], "flight_id long, line_no long, line string"),
        "mission_legs": spark.createDataFrame([(0, 1, "climb", 5, 0.0), (0, 2, "cruise", 5, 4e6), (1, 1, "climb", 9, 2e6)], "flight_id long, leg_no long, phase string, planned_s long, started_tick double"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    expected, shuffles = triage.phase_fault_profile(spark, folder).collect(), []
    for module, name in ((cleaning, "frame_deltas"), (ingest, "distinct_frames")):
        monkeypatch.setattr(module, name, lambda *args, step=getattr(module, name), **options: shuffles.append(step) or step(*args, **options))
    phases = spark.read.parquet(triage.run_mission_debrief(spark, folder, str(tmp_path / "out"))["phases"])
    assert len(shuffles) == 1
    assert sum(r.record_count for r in expected) == 400
    assert_same_rows(rows_of(map(tuple, phases.collect())), rows_of(map(tuple, expected)))
