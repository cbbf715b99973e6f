"""Readers for the telemetry tables and a writer for result tables.

Input tables are Parquet, one folder or file per table under a data folder:
``telemetry_frames``, ``log_lines``, ``flight_logs``, ``vehicles`` and
``status_codes``. Reads select columns by name, so Catalyst prunes the scan
to the columns a query uses and pushes filters into it.

Result tables are written as snapshots, ``<table>/snapshot=<time>-<id>``,
listed in an append-only version log ``<table>/versions``. A new write
replaces the table's content for readers by adding a snapshot and its log
row, so a reader never sees a half-written table. The snapshot before the
current one stays for those who still read it; older ones that this process
wrote are removed. Those of earlier processes are left to their owner, who gets
a list from :func:`old_snapshots`.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.schema import FRAME_COLUMNS, MANIFEST_COLUMNS


# Snapshots that this process wrote and has not removed, oldest first, by table.
_written: dict[str, list[str]] = defaultdict(list)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_frames(spark: SparkSession, data_dir: str, with_received_at: bool = False) -> DataFrame:
    """Decoded frames as received: one row per logged frame, retry copies included."""
    cols = [*FRAME_COLUMNS, *(["received_at"] if with_received_at else [])]
    return read_table(spark, data_dir, "telemetry_frames").select(*cols)


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload manifest: one row per upload of a flight log."""
    return read_table(spark, data_dir, "flight_logs").select(*MANIFEST_COLUMNS)


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicles")


def read_mission_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mission plans: one row per leg of a flight."""
    return read_table(spark, data_dir, "mission_legs").select("flight_id", "leg_no", "phase", "planned_s", "started_tick")


def read_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_codes").select("code", "status")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV logs, one row per physical line."""
    return read_table(spark, data_dir, "log_lines").select("flight_id", "line_no", "line")


def _missing_path(err: Exception) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


def _versions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table_dir.rstrip('/')}/versions").orderBy(F.desc("written_at"), F.desc("path"))
    except Exception as err:
        if _missing_path(err):
            return None
        raise


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete snapshot of a result table, or None."""
    versions = _versions(spark, table_dir)
    newest = versions.select("path").limit(1).collect() if versions is not None else []
    return newest[0].path if newest else None


def old_snapshots(spark: SparkSession, table_dir: str) -> DataFrame:
    """(path, written_at, format) of snapshots that a newer one replaced, newest
    first; some may be gone already."""
    versions = _versions(spark, table_dir)
    if versions is None:
        raise FileNotFoundError(f"no snapshot recorded under {table_dir}")
    return versions.offset(1)


def _remove_replaced(spark: SparkSession, table_dir: str) -> None:
    """Removes this process's snapshots of a table but for the last two."""
    written = _written[table_dir.rstrip("/")]
    while len(written) > 2:
        folder = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_table(df: DataFrame, table_dir: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new snapshot of ``table_dir`` and return its path.

    The data goes to a folder of its own; the snapshot becomes current when
    its row is appended to the table's version log."""
    spark = df.sparkSession
    now = datetime.now(timezone.utc)
    path = f"{table_dir.rstrip('/')}/snapshot={now.strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").options(**options).format(fmt).save(path)
    record = spark.createDataFrame([(path, now.replace(tzinfo=None), fmt)], "path string, written_at timestamp_ntz, format string")
    record.coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/versions")
    _written[table_dir.rstrip("/")].append(path)
    _remove_replaced(spark, table_dir)
    return path


def read_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current content of a Parquet result table written by :func:`write_table`."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no snapshot recorded under {table_dir}")
    return spark.read.parquet(path)
