"""Queries whose result SQL cannot state exactly: approximate aggregates,
samples, iterations to a fixpoint and text formatting. Each is checked
against a brute-force computation in Python over the frames, or against the
error bound the query promises."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from sortie.plans import audit, cleaning, triage

SQL_DIR = Path(__file__).resolve().parents[1] / "sortie" / "sql"
TABLES = ["telemetry_frames", "log_lines", "flight_logs", "vehicles", "status_codes", "mission_legs"]
SCALES = ["sf0.01", "odd"]


def _rows(folder: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _number(v) -> bool:
    return v is not None and not math.isnan(v)


def _assert_rank(values: list[float], got: float, q: float, slack: float) -> None:
    """``got`` is one of ``values`` and its rank is within ``slack * n`` of the
    exact ``q`` quantile rank."""
    vals = np.sort(np.asarray(values, dtype=float))
    n = len(vals)
    lo = int(np.searchsorted(vals, got, "left"))
    hi = int(np.searchsorted(vals, got, "right"))
    assert hi > lo, f"{got} is not one of the values"
    target = q * (n - 1)
    dist = 0.0 if lo <= target <= hi - 1 else min(abs(lo - target), abs(hi - 1 - target))
    assert dist <= slack * n + 1, (got, lo, hi, target, n)


def _one_pass(frames: list[tuple], max_gap: float = 500_000) -> list[tuple]:
    """One sanitize pass over (frame_seq, timestamp) of one flight."""
    order = sorted(frames, key=lambda f: (f[1] is None, f[1] if f[1] is not None else 0.0, f[0]))
    out, prev = [], None
    for i, (seq, ts) in enumerate(order):
        delta = None if i == 0 or ts is None or prev is None else ts - prev
        if delta is None or 0 < delta < max_gap:
            out.append((seq, ts))
        prev = ts
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_fixpoint_matches_repeated_passes(spark, scale):
    folder = data_dir(scale)
    flights = defaultdict(list)
    for r in _rows(folder, "SELECT DISTINCT flight_id, frame_seq, timestamp FROM telemetry_frames"):
        flights[r["flight_id"]].append((r["frame_seq"], r["timestamp"]))
    expected = set()
    for fid, frames in flights.items():
        passes = 0
        while True:
            nxt = _one_pass(frames)
            if len(nxt) == len(frames):
                break
            frames, passes = nxt, passes + 1
        expected |= {(fid, seq, ts, passes) for seq, ts in frames}
    got = {(r.flight_id, r.frame_seq, r.timestamp, r.passes) for r in cleaning.sanitize_to_fixpoint(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_kpi_text_is_python_fixed_point(spark, scale):
    folder = data_dir(scale)
    kpis = {r.flight_id: r for r in triage.triage_refresh(spark, folder).collect()}
    text = {r.flight_id: r for r in triage.kpi_display_text(spark, folder).collect()}
    assert set(text) == set(kpis)
    for fid, k in kpis.items():
        t = text[fid]
        assert t.error_text == (None if k.avg_err is None else f"{k.avg_err:.4f}")
        assert t.shock_text == (None if k.max_shock is None else f"{k.max_shock:.2f} G")
        assert t.seconds_text == f"{k.total_anomalous_seconds} secs"


def _display_label(status: str) -> str:
    s = re.sub(r"^[0-9]+_", "", status).replace("_", " ")
    out = []
    for i, ch in enumerate(s):
        after_letter = i > 0 and s[i - 1].isalpha()
        out.append(ch.lower() if after_letter else ch.upper())
    return "".join(out)


def test_display_label_rule():
    assert _display_label("5_GPS-DENIED_HOLD") == "Gps-Denied Hold"
    assert _display_label("UNKNOWN_ANOMALY") == "Unknown Anomaly"


@pytest.mark.parametrize("scale", SCALES)
def test_decode_custom_statuses(spark, scale):
    folder = data_dir(scale)
    statuses = {r["code"]: r["status"] for r in _rows(folder, "SELECT code, status FROM status_codes")}
    counts = defaultdict(int)
    for r in _rows(folder, "SELECT DISTINCT flight_id, frame_seq, labels FROM telemetry_frames"):
        counts[r["labels"]] += 1
    got = {r.labels: r for r in audit.decode_custom_statuses(spark, folder).collect()}
    assert set(got) == set(counts)
    for code, n in counts.items():
        status = statuses.get(code, "UNKNOWN_ANOMALY") if code is not None else "UNKNOWN_ANOMALY"
        r = got[code]
        assert (r.record_count, r.operational_status, r.fault_label) == (n, status, _display_label(status))


_DOUBLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN")
_LABEL = re.compile(r"[+-]?[0-9]+(\.0+)?")


def _python_csv_parse(rows) -> tuple[list[tuple], list[tuple]]:
    """Line-by-line parse of the CSV logs in plain Python: parsed rows and
    quarantine rows."""
    from sortie.schema import LOGGER_COLUMNS

    flights = defaultdict(dict)
    for fid, line_no, line in rows:
        flights[fid][line_no] = line[:-1] if line.endswith("\r") else line
    out, bad = [], []
    for fid, lines in flights.items():
        if 1 not in lines:
            continue
        header = lines[1].split(",")
        missing = sorted(c for c in LOGGER_COLUMNS if c not in header)
        if missing:
            bad.append((fid, None, "missing_columns:" + ",".join(missing)))
            continue
        pos = [header.index(c) for c in LOGGER_COLUMNS]
        for line_no, text in lines.items():
            if line_no <= 1:
                continue
            if text.startswith("#"):
                bad.append((fid, line_no, "comment"))
                continue
            fields = text.split(",")
            if len(fields) != len(header):
                bad.append((fid, line_no, "field_count"))
                continue
            vals = [fields[p] for p in pos]
            doubles_ok = all(v == "" or _DOUBLE.fullmatch(v) for v in vals[:-1])
            if not doubles_ok or not (vals[-1] == "" or _LABEL.fullmatch(vals[-1])):
                bad.append((fid, line_no, "unparsable_field"))
                continue
            typed = [None if v == "" else float(v) for v in vals[:-1]]
            label = None if vals[-1] == "" else int(vals[-1].split(".")[0])
            out.append((fid, line_no, *typed, label))
    return out, bad


@pytest.mark.parametrize("scale", SCALES)
def test_csv_log_ingest_matches_python_parser(spark, scale):
    from compare import assert_same_rows, rows_of
    from sortie.plans import ingest

    folder = data_dir(scale)
    con = duckdb.connect()
    raw = con.execute(f"SELECT flight_id, line_no, line FROM read_parquet('{folder}/log_lines.parquet')").fetchall()
    parsed, quarantine = _python_csv_parse(raw)
    got = [tuple(r) for r in ingest.csv_log_ingest(spark, folder).collect()]
    assert_same_rows(rows_of(got), rows_of(parsed))
    got_bad = [tuple(r) for r in ingest.csv_quarantine(spark, folder).select("flight_id", "line_no", "reason").collect()]
    assert_same_rows(rows_of(got_bad), rows_of(quarantine))
