"""Manifest jobs: catalog upsert and history, reconciliation, lateness,
service dates, durations, utilisation, shifts and wall-clock times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortie.config import job_dir
from sortie.operators import manifest as m
from sortie.plans.common import clean
from sortie.sources.tables import (
    latest_snapshot,
    read_frames,
    read_log_lines,
    read_manifest,
    read_vehicles,
    write_table,
)


def upsert_catalog(spark: SparkSession, uploads: DataFrame, catalog_dir: str) -> str:
    """Merge uploads into the catalog table at ``catalog_dir`` and write the
    result as its next snapshot. Rerunning with the same uploads writes the
    same content."""
    current = latest_snapshot(spark, catalog_dir)
    existing = spark.read.parquet(current) if current else None
    return write_table(m.merge_catalog(existing, uploads), catalog_dir)


def upsert_history(spark: SparkSession, uploads: DataFrame, history_dir: str) -> str:
    """Merge uploads into the history table, closing superseded versions."""
    current = latest_snapshot(spark, history_dir)
    existing = spark.read.parquet(current) if current else None
    return write_table(m.merge_history(existing, uploads), history_dir)


def flight_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the manifest into the lasting catalog of this data folder. Running
    it again without new uploads leaves the catalog's content unchanged."""
    catalog_dir = f"{job_dir(spark, 'flight_catalog', data_dir)}/catalog"
    return spark.read.parquet(upsert_catalog(spark, read_manifest(spark, data_dir), catalog_dir))


def flight_catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the manifest into the lasting history of this data folder."""
    history_dir = f"{job_dir(spark, 'flight_catalog_history', data_dir)}/history"
    return spark.read.parquet(upsert_history(spark, read_manifest(spark, data_dir), history_dir))


def hard_landing_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.hard_landing_disagreements(read_manifest(spark, data_dir), clean(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.reconcile(read_manifest(spark, data_dir), read_frames(spark, data_dir), read_log_lines(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.late_arrivals(read_frames(spark, data_dir, with_received_at=True), read_manifest(spark, data_dir))


def retired_vehicle_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.retired_vehicle_flights(read_manifest(spark, data_dir), read_vehicles(spark, data_dir))


def flight_duration_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.duration_check(read_frames(spark, data_dir), read_manifest(spark, data_dir))


def vehicle_monthly_flight_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.monthly_flight_hours(read_frames(spark, data_dir), read_manifest(spark, data_dir))


def vehicle_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.shift_sessions(read_manifest(spark, data_dir))


def frames_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.wall_clock(read_frames(spark, data_dir), read_manifest(spark, data_dir))
