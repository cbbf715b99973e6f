"""Fleet jobs: per vehicle, model, firmware, site and day; top lists;
statistics and the one-row-per-flight summary mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import new_run_dir
from sortie.operators import cleaning, fleet, ordered, runs, statistics, triage
from sortie.operators.manifest import latest_manifest
from sortie.plans.common import clean, materialize, raw_frames
from sortie.sources.tables import read_manifest, read_vehicles


def vehicle_fault_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.vehicle_fault_summary(clean(spark, data_dir))


def model_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.model_fault_profile(clean(spark, data_dir), read_vehicles(spark, data_dir))


def firmware_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.firmware_fault_rates(clean(spark, data_dir), read_manifest(spark, data_dir))


def site_daily_anomalous_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.site_daily_anomalous_seconds(clean(spark, data_dir), read_manifest(spark, data_dir))


def daily_fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.daily_fleet_kpis(clean(spark, data_dir), read_manifest(spark, data_dir))


def top_vehicles_by_anomalous_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.top_vehicles_by_anomalous_seconds(clean(spark, data_dir), 10)


def top_flights_by_peak_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.top_flights_by_peak_shock(clean(spark, data_dir), 20)


def critical_trauma_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.critical_trauma_events(clean(spark, data_dir))


def approx_shock_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.shock_quantiles_by_class(clean(spark, data_dir))


def approx_error_p95_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.error_p95_by_vehicle(clean(spark, data_dir))


def approx_distinct_seconds_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.distinct_seconds_by_vehicle(clean(spark, data_dir))


def sampled_frames_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.sample_frames(clean(spark, data_dir), 0.01, seed=42)


def sigma_clipped_error_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.sigma_clip(statistics.normal_error_values(clean(spark, data_dir)))


def shock_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.shock_zscore_outliers(clean(spark, data_dir))


def repeat_fault_vehicles(spark: SparkSession, data_dir: str, min_flights: int = 3) -> DataFrame:
    """Runs of at least ``min_flights`` consecutive flights of a vehicle (by
    manifest start, NULL last, then flight id) with the same dominant fault.
    The scan over a vehicle's flights runs in chunks of one month of starts."""
    c = clean(spark, data_dir)
    dominant = fleet.dominant_faults(c)
    vehicle = c.groupBy("flight_id").agg(F.min("vehicle_id").alias("vehicle_id"))
    starts = latest_manifest(read_manifest(spark, data_dir), "started_at")
    flights = dominant.join(vehicle, "flight_id").join(starts, "flight_id", "left")
    month = F.when(
        F.col("started_at").isNull(), F.lit(ordered.LAST_CHUNK)
    ).otherwise(F.months_between(F.col("started_at"), F.lit("1970-01-01").cast("timestamp_ntz")).cast("long"))
    flights = flights.withColumn("_month", month)
    order = ["started_at", "flight_id"]
    keys = ["vehicle_id"]
    flights = ordered.with_neighbour(flights, keys, "_month", order, ["dominant_fault"], "_prev")
    starts_run = F.col("_prev").isNull() | ~F.col("_prev.dominant_fault").eqNullSafe(F.col("dominant_fault"))
    marker = F.struct(F.col("started_at").isNull().alias("n"), F.col("started_at").alias("s"), F.col("flight_id").alias("f"))
    flights = ordered.assign_runs(flights.withColumn("_start", starts_run), keys, "_month", order, "_start", marker, "_run")
    grouped = flights.where(F.col("dominant_fault").isNotNull()).groupBy("vehicle_id", "_run", "dominant_fault").agg(
        F.min_by("flight_id", F.struct(F.col("started_at").isNull(), "started_at", "flight_id")).alias("first_flight_id"),
        F.max_by("flight_id", F.struct(F.col("started_at").isNull(), "started_at", "flight_id")).alias("last_flight_id"),
        F.count(F.lit(1)).alias("flights"),
    )
    return grouped.where(F.col("flights") >= F.lit(min_flights)).select(
        "vehicle_id", F.col("dominant_fault").alias("fault_label"), "first_flight_id", "last_flight_id", "flights"
    )


def mission_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle model, how long flights last before their first critical
    oscillation."""
    return fleet.survival(clean(spark, data_dir), read_vehicles(spark, data_dir))


def flight_summary(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """One wide row per flight of the frames table: manifest, vehicle model,
    lineage, triage KPIs and fault-window count. The frames are ordered once and
    stored under ``out_dir``. Every part is first reduced to one row per flight,
    so the joins never see frames."""
    needed = ["flight_id", "vehicle_id", "frame_seq", "timestamp", "ErrRP", "abAccX", "abAccY", "abAccZ", "labels"]
    frames = deltas = materialize(cleaning.frame_deltas(raw_frames(spark, data_dir).select(*needed)), f"{out_dir}/deltas")
    enriched = cleaning.enrich(cleaning.sanitize_deltas(deltas, keep_chunk=True))
    lineage = cleaning.lineage_of_deltas(deltas).select("flight_id", "raw_records", "validated_records")
    vehicle = frames.groupBy("flight_id").agg(F.min("vehicle_id").alias("vehicle_id"))
    kpis = triage.kpi_summary(enriched).select("flight_id", "avg_err", "max_shock", "total_anomalous_seconds")
    chunks = cleaning.dealt(enriched, [*cleaning.KEYS, cleaning.CHUNK], deltas.count())
    windows = runs.fault_windows(chunks).groupBy("flight_id").agg(F.count(F.lit(1)).alias("fault_windows"))
    manifest = latest_manifest(read_manifest(spark, data_dir), "site", "firmware", "started_at")
    models = read_vehicles(spark, data_dir).select("vehicle_id", "model")
    return (
        vehicle.join(models, "vehicle_id", "left")
        .join(manifest, "flight_id", "left")
        .join(lineage, "flight_id", "left")
        .join(kpis, "flight_id", "left")
        .join(windows, "flight_id", "left")
        .select(
            "flight_id",
            "vehicle_id",
            "model",
            "site",
            "firmware",
            "started_at",
            "raw_records",
            "validated_records",
            "avg_err",
            "max_shock",
            F.coalesce("total_anomalous_seconds", F.lit(0)).cast("long").alias("total_anomalous_seconds"),
            F.coalesce("fault_windows", F.lit(0)).cast("long").alias("fault_windows"),
        )
    )


def flight_summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight summary table, written to a new snapshot and read back."""
    out_dir = new_run_dir(spark, "flight_summary_mart")
    return materialize(flight_summary(spark, data_dir, out_dir), f"{out_dir}/flight_summary")
