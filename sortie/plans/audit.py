"""Audit and briefing jobs over the raw frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import new_run_dir
from sortie.operators import audit, cleaning, runs, statistics, triage
from sortie.plans.common import clean, materialize, raw_frames, sanitized
from sortie.sources.tables import read_status_codes, write_table


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.label_distribution(raw_frames(spark, data_dir))


def flight_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.flight_label_distribution(raw_frames(spark, data_dir))


def run_raw_health_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Write the fault-code distribution and the per-flight timing table."""
    out_dir = out_dir or new_run_dir(spark, "raw_health_audit")
    frames = raw_frames(spark, data_dir)
    labels = write_table(audit.label_distribution(frames), f"{out_dir}/label_distribution")
    timing = write_table(audit.timing_audit(frames), f"{out_dir}/timing")
    return {"label_distribution": labels, "timing": timing}


def raw_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_raw_health_audit(spark, data_dir)["timing"])


def timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampling of all raw frames in one row."""
    return audit.fleet_timing_audit(raw_frames(spark, data_dir))


def lineage_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, repeated, post-gap and validated frames per vehicle. A frame counts
    for the vehicle it names; its step is taken within its whole flight."""
    deltas = cleaning.frame_deltas(raw_frames(spark, data_dir))
    return cleaning.lineage_of_deltas(deltas, keys=["vehicle_id"]).drop("removed_records", "anomalous_ticks")


def fleet_lineage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lineage counts summed over flights, with the flight count."""
    per_flight = cleaning.lineage_counts(raw_frames(spark, data_dir))
    cols = ["raw_records", "duplicate_records", "gap_records", "removed_records", "validated_records", "anomalous_ticks"]
    return per_flight.agg(
        F.count(F.lit(1)).alias("flights"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.status_distribution(spark, sanitized(spark, data_dir))


def run_briefing_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Write the static briefing's tables: lineage per flight, status
    distribution, fault windows and fault cards."""
    out_dir = out_dir or new_run_dir(spark, "briefing_refresh")
    deltas = materialize(cleaning.frame_deltas(raw_frames(spark, data_dir)), f"{out_dir}/frame_deltas")
    s = cleaning.sanitize_deltas(deltas, keep_chunk=True)
    enriched = cleaning.enrich(s)
    return {
        "status_distribution": write_table(audit.status_distribution(spark, s), f"{out_dir}/status_distribution"),
        "fault_windows": write_table(runs.fault_windows(cleaning.dealt(enriched, [*cleaning.KEYS, cleaning.CHUNK], deltas.count())), f"{out_dir}/fault_windows"),
        "fault_cards": write_table(triage.fault_cards(enriched), f"{out_dir}/fault_cards"),
        "lineage": write_table(cleaning.lineage_of_deltas(deltas), f"{out_dir}/lineage"),
    }


def briefing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_briefing_refresh(spark, data_dir)["lineage"])


def repeated_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.repeated_timestamps(raw_frames(spark, data_dir))


def blackout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.blackouts(raw_frames(spark, data_dir))


def sensor_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.sensor_quality(raw_frames(spark, data_dir))


def out_of_order_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.out_of_order_frames(raw_frames(spark, data_dir))


def decode_custom_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.decode_statuses(raw_frames(spark, data_dir), read_status_codes(spark, data_dir))


def frozen_controller_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of a second or more with a tracking error of exactly zero."""
    return runs.frozen_windows(clean(spark, data_dir))


def pre_fault_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fault class, how the sensors behaved just before its windows began."""
    enriched = materialize(
        clean(spark, data_dir).select("flight_id", "frame_seq", "timestamp", "labels", "ErrRP", "total_kinetic_shock_g", cleaning.CHUNK),
        f"{new_run_dir(spark, 'pre_fault_signature')}/clean_frames",
    )
    return runs.lead_in_profile(enriched, runs.fault_windows(cleaning.dealt(enriched, [*cleaning.KEYS, cleaning.CHUNK])))


def fault_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.fault_windows(clean(spark, data_dir))


def fault_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.fault_cards(clean(spark, data_dir))


def approx_median_period_by_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.median_period_by_flight(raw_frames(spark, data_dir))
