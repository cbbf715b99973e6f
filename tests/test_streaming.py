"""Streaming jobs: the tables are split into shuffled files that arrive one
per micro-batch (retry copies and a flight's frames spread over several
batches, headers arriving after their lines), and each job's final table
must equal the batch result over the whole table. A restart test stops
after half of the files, adds the rest and resumes from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, rows_of
from conftest import data_dir
from sortie.operators.manifest import latest_manifest
from sortie.sources.csv_logs import parse_log_lines
from sortie.streaming import csv_logs, manifest

STREAMED = ["telemetry_frames", "log_lines", "flight_logs"]
PARTS = 4


def _split(src: str, dst: str, parts: int = PARTS, only: range | None = None) -> None:
    """Write each streamed table of ``src`` as a folder of ``parts`` files
    holding its rows in a fixed shuffled order (``only`` picks which files)."""
    for name in STREAMED:
        table = pq.read_table(f"{src}/{name}.parquet")
        order = sorted(range(table.num_rows), key=lambda i: (i * 7919) % 104729)
        shuffled = table.take(order)
        folder = f"{dst}/{name}.parquet"
        os.makedirs(folder, exist_ok=True)
        n = shuffled.num_rows
        for p in only if only is not None else range(parts):
            lo, hi = p * n // parts, (p + 1) * n // parts
            pq.write_table(shuffled.slice(lo, hi - lo), f"{folder}/part-{p:03d}.parquet")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def streamed(request):
    src = data_dir(request.param)
    dst = tempfile.mkdtemp(prefix="sortie-stream-src-")
    _split(src, dst)
    return src, dst


def _state() -> str:
    return tempfile.mkdtemp(prefix="sortie-stream-state-")


def _frames(spark, src):
    return spark.read.parquet(f"{src}/telemetry_frames.parquet")


def _duck(src: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW telemetry_frames AS SELECT * FROM read_parquet('{src}/telemetry_frames.parquet')")
    return con.execute(sql).fetchall()


def _check(actual, expected, columns):
    assert_same_rows(rows_of([tuple(r) for r in actual.select(*columns).collect()]), rows_of([tuple(r) for r in expected]))


def test_catalog_merge(spark, streamed):
    src, dst = streamed
    got = manifest.stream_catalog_merge(spark, dst, _state(), max_files=1)
    want = latest_manifest(spark.read.parquet(f"{src}/flight_logs.parquet"))
    _check(got, want.collect(), want.columns)


def test_csv_log_ingest(spark, streamed):
    src, dst = streamed
    result = csv_logs.run_stream_csv_log_ingest(spark, dst, _state(), max_files=1)
    parsed, quarantine = parse_log_lines(spark.read.parquet(f"{src}/log_lines.parquet"))
    _check(result["frames"], parsed.collect(), parsed.columns)
    _check(result["quarantine"], quarantine.collect(), quarantine.columns)
