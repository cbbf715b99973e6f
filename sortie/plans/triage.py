"""Triage jobs: timelines, KPIs, class profiles, rankings and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import new_run_dir
from sortie.functions.expressions import fault_index, label_of_index
from sortie.operators import cleaning, missions, runs, statistics, triage
from sortie.operators.manifest import LATE_AFTER_S, arrival_lateness
from sortie.plans.common import clean, materialize
from sortie.plans.ingest import combine_raw_frames
from sortie.schema import ALL_LABELS, NORMAL_LABEL
from sortie.sources.csv_logs import parse_log_lines
from sortie.sources.tables import read_frames, read_log_lines, read_manifest, read_mission_legs, write_table


def fleet_kpi_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fleet-wide row: mean error over all clean frames, drift flag,
    peak shock, trauma flag and anomalous flight-seconds."""
    return triage.kpi_summary(clean(spark, data_dir), keys=())


def second_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.downsample(clean(spark, data_dir))


def anomalous_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.anomalous_seconds(triage.downsample(clean(spark, data_dir)))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-flight KPIs with every class but normal flight selected."""
    enriched = clean(spark, data_dir)
    selected = [c for c in ALL_LABELS if c != NORMAL_LABEL]
    return triage.kpi_summary(cleaning.filter_faults(enriched, selected))


def run_triage_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Write the triage view with every class selected: timeline, class
    profile, both rankings and the per-flight KPIs."""
    out_dir = out_dir or new_run_dir(spark, "triage_refresh")
    enriched = materialize(clean(spark, data_dir), f"{out_dir}/clean_frames")
    profile_path = write_table(triage.fault_profile(enriched), f"{out_dir}/fault_profile")
    profile = spark.read.parquet(profile_path)
    return {
        "timeline": write_table(triage.downsample(enriched), f"{out_dir}/second_timeline"),
        "fault_profile": profile_path,
        "rank_by_error": write_table(triage.rank_by_error(profile), f"{out_dir}/rank_by_error"),
        "rank_by_shock": write_table(triage.rank_by_shock(profile), f"{out_dir}/rank_by_shock"),
        "kpis": write_table(triage.kpi_summary(enriched), f"{out_dir}/kpis"),
    }


def triage_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_triage_refresh(spark, data_dir)["kpis"])


def fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.fault_profile(clean(spark, data_dir))


def rank_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.rank_by_error(triage.fault_profile(clean(spark, data_dir)))


def rank_by_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.rank_by_shock(triage.fault_profile(clean(spark, data_dir)))


def timeline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.timeline_series(triage.downsample(clean(spark, data_dir)))


def kpi_display_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return triage.kpi_display_text(triage.kpi_summary(clean(spark, data_dir)))


def kpi_by_single_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight and present class, the KPIs with that class alone
    selected: the grouping keys carry the class, so one pass serves all."""
    enriched = clean(spark, data_dir).withColumn("_class", fault_index("labels"))
    kpis = triage.kpi_summary(enriched, keys=("flight_id", "_class"))
    return kpis.select(
        "flight_id",
        label_of_index("_class").alias("fault_label"),
        "avg_err",
        "elevated_drift",
        "max_shock",
        "critical_trauma",
        "total_anomalous_seconds",
    )


def fault_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.fault_transitions(clean(spark, data_dir))


def fault_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.fault_window_stats(runs.fault_windows(clean(spark, data_dir)))


def label_flicker_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.label_flicker(clean(spark, data_dir))


def rolling_error_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.rolling_error(clean(spark, data_dir))


def fault_onset_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.fault_onset_latency(clean(spark, data_dir))


def run_intake_triage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Triage everything received: write the quarantine of the CSV logs, the
    sanitized frames of both sources and the KPIs of every log. A log is a flight
    from one source; logs never affect each other."""
    out_dir = out_dir or new_run_dir(spark, "intake_triage")
    log = ["flight_id", "source"]
    frames, lines = read_frames(spark, data_dir), read_log_lines(spark, data_dir)
    parsed, quarantine = parse_log_lines(lines)
    bad = write_table(quarantine, f"{out_dir}/quarantine")
    raw = combine_raw_frames(frames, parsed, read_manifest(spark, data_dir), dedupe=False)
    deltas = materialize(cleaning.frame_deltas(raw, log, rows=frames.count() + lines.count()), f"{out_dir}/deltas")
    clean_path = write_table(cleaning.sanitize_deltas(deltas, keys=log, keep_chunk=True), f"{out_dir}/sanitized")
    counts = cleaning.lineage_of_deltas(deltas, keys=log).select(*log, "raw_records", "validated_records")
    measured = triage.kpi_summary(cleaning.enrich(spark.read.parquet(clean_path)), log)
    kpis = counts.join(measured, log, "left").fillna(False, ["elevated_drift", "critical_trauma"]).fillna(0, ["total_anomalous_seconds"])
    return {"quarantine": bad, "sanitized": clean_path, "kpis": write_table(kpis, f"{out_dir}/kpis")}


def intake_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_intake_triage(spark, data_dir)["kpis"])


def phase_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    received = read_frames(spark, data_dir).count()
    return missions.phase_fault_profile(clean(spark, data_dir), read_mission_legs(spark, data_dir), received)


def mission_plan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned and logged time of every planned flight, from both kinds of log."""
    parsed, _ = parse_log_lines(read_log_lines(spark, data_dir))
    ticks = read_frames(spark, data_dir).select("flight_id", "timestamp").unionByName(parsed.select("flight_id", "timestamp"))
    return missions.plan_check(read_mission_legs(spark, data_dir), ticks)


def run_mission_debrief(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Debrief the missions: write the KPIs of every leg over the sanitized frames
    of both kinds of log, the plan comparison per flight and the faults by phase."""
    out_dir = out_dir or new_run_dir(spark, "mission_debrief")
    plans = read_mission_legs(spark, data_dir)
    frames = cleaning.enrich(spark.read.parquet(run_intake_triage(spark, data_dir, f"{out_dir}/intake")["sanitized"]))
    return {
        "legs": write_table(missions.leg_debrief(frames, plans), f"{out_dir}/legs"),
        "plan_check": write_table(mission_plan_check(spark, data_dir), f"{out_dir}/plan_check"),
        # Logs are sanitized apart, so these are the clean frames of phase_fault_profile.
        "phases": write_table(missions.phase_fault_profile(frames.where("source = 'frames'"), plans), f"{out_dir}/phases"),
    }


def mission_debrief(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_mission_debrief(spark, data_dir)["legs"])


def triage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late frames changed the triage of each flight that had some: the picture
    without them, sanitized anew, against the one of all frames."""
    out_dir = new_run_dir(spark, "triage_revisions")
    lateness = arrival_lateness(read_frames(spark, data_dir, with_received_at=True), read_manifest(spark, data_dir))
    late = materialize(lateness.where(F.col("lateness_s") > F.lit(LATE_AFTER_S)).select("flight_id", "frame_seq"), f"{out_dir}/late")
    flights = late.groupBy("flight_id").agg(F.count(F.lit(1)).alias("late_frames"))
    received = read_frames(spark, data_dir)
    frames = received.join(flights, "flight_id", "left_semi")
    in_time = frames.join(late, ["flight_id", "frame_seq"], "left_anti")
    first, final = (triage.kpi_summary(cleaning.clean_frames(f, rows=received.count())) for f in (in_time, frames))
    return flights.join(triage.kpi_revisions(first, final), "flight_id")
