"""Mission plans against what was flown: the leg each frame belongs to, fault
profiles by flight phase, and planned against logged time.

A plan has one row per leg with the logger tick at which the leg began; rows
that share (flight_id, leg_no) are copies. A frame belongs to the latest leg
begun at or before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.functions.expressions import nan_to_null
from sortie.operators.cleaning import CHUNK, KEYS, dealt
from sortie.operators.ordered import running_max, time_chunk
from sortie.operators.triage import kpis_of_seconds, second_partials


def _phase() -> Column:
    return F.lower(F.regexp_replace("phase", r"^\s+|\s+$", ""))


def legs_of(plans: DataFrame) -> DataFrame:
    """One row per leg, its phase lower-cased without surrounding white space
    and ``started_tick`` NULL unless the leg was begun."""
    legs = plans.dropDuplicates(["flight_id", "leg_no"])
    return legs.select("flight_id", "leg_no", _phase().alias("phase"), "planned_s", nan_to_null("started_tick").alias("started_tick"))


def with_leg(enriched: DataFrame, plans: DataFrame, chunk_ticks: int | None = None, n_frames: int | None = None) -> DataFrame:
    """Adds ``leg``, a struct of ``started_tick``, ``leg_no`` and ``phase``: the
    leg with the greatest start at or before the frame (of equal ones the last
    planned), or NULL. Legs and frames are ordered together in time chunks, so a
    long flight spreads over many tasks. ``n_frames`` is about how many frames
    there are; without it they are counted."""
    chunk = time_chunk("timestamp", chunk_ticks) if chunk_ticks else time_chunk("timestamp")
    begun = legs_of(plans).where(F.col("started_tick").isNotNull())
    begun = begun.select(
        *KEYS, F.col("started_tick").alias("timestamp"), F.struct("started_tick", "leg_no", "phase").alias("_leg"), F.lit(False).alias("_frame")
    )
    rows = enriched.withColumn("_frame", F.lit(True)).unionByName(begun, allowMissingColumns=True)
    # False sorts first: a leg begins before the frame with its tick.
    rows = dealt(rows.withColumn(CHUNK, chunk), [*KEYS, CHUNK], enriched.count() if n_frames is None else n_frames)
    placed = running_max(rows, KEYS, CHUNK, ["timestamp", "_frame"], "_leg", "leg")
    return placed.where("_frame").drop("_frame", "_leg")


def phase_fault_profile(enriched: DataFrame, plans: DataFrame, n_frames: int | None = None) -> DataFrame:
    """Per flight phase and fault label: frames, their share of the phase's
    frames, mean tracking error and peak shock. Phase NULL holds frames outside
    any leg with a phase. ``n_frames`` is that of :func:`with_leg`."""
    frames = enriched.select(*KEYS, "timestamp", "fault_label", nan_to_null("ErrRP").alias("_err"), nan_to_null("total_kinetic_shock_g").alias("_shock"))
    profile = with_leg(frames, plans, n_frames=n_frames).groupBy(F.col("leg.phase").alias("phase"), "fault_label").agg(
        F.count(F.lit(1)).alias("record_count"), F.avg("_err").alias("avg_rp_error"), F.max("_shock").alias("peak_shock_g")
    )
    share = F.col("record_count") / F.sum("record_count").over(Window.partitionBy("phase"))
    return profile.select("phase", "fault_label", "record_count", share.alias("phase_share"), "avg_rp_error", "peak_shock_g")


def leg_debrief(enriched: DataFrame, plans: DataFrame) -> DataFrame:
    """Per planned leg, begun or not: its phase, planned and flown seconds, frames
    and triage KPIs over its own frames. ``enriched`` may hold several logs of a
    flight, told apart by ``source``. A second shared by two legs can count in both;
    a leg without frames has no measures and no alert."""
    leg, first = [*KEYS, "leg_no"], ["timestamp", "frame_seq", "source"]
    frames = enriched.select(*KEYS, *first, "second_bucket", "labels", "ErrRP", "total_kinetic_shock_g")
    frames = with_leg(frames, plans).where(F.col("leg").isNotNull()).withColumn("leg_no", F.col("leg.leg_no"))
    # A second's last frame comes from the least negated timestamp.
    seconds = second_partials(frames.withColumn("_until", -F.col("timestamp")), leg, least=["timestamp", "_until"], order=first)
    spans = seconds.groupBy(*leg).agg(F.sum("frames").alias("frames"), (-(F.min("_until") + F.min("timestamp")) / F.lit(1e6)).alias("flown_s"))
    debrief = legs_of(plans).join(spans, leg, "left").join(kpis_of_seconds(seconds, leg), leg, "left")
    return debrief.fillna(False, ["elevated_drift", "critical_trauma"]).fillna(0, ["frames", "total_anomalous_seconds"]).select(
        *leg, "phase", "planned_s", "frames", "flown_s", "avg_err", "max_shock", "elevated_drift", "critical_trauma", "total_anomalous_seconds"
    )


def plan_check(plans: DataFrame, ticks: DataFrame) -> DataFrame:
    """Per planned flight: legs, those begun, planned seconds (NULL if a leg has
    none), logged seconds between the first and last of ``ticks`` (flight_id,
    timestamp), the overrun, and the phase of the first leg never begun."""
    missed = F.when(F.col("started_tick").isNull(), F.col("leg_no"))
    planned = legs_of(plans).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.count("started_tick").alias("begun_legs"),
        F.when(F.count("planned_s") == F.count(F.lit(1)), F.sum("planned_s")).alias("planned_s"),
        F.min_by(F.struct("phase"), missed)["phase"].alias("first_missed_phase"),
    )
    time = nan_to_null("timestamp")
    logged = ticks.groupBy("flight_id").agg(((F.max(time) - F.min(time)) / F.lit(1e6)).alias("logged_s"))
    return planned.join(logged, "flight_id", "left").select(
        "flight_id", "legs", "begun_legs", "planned_s", "logged_s", (F.col("logged_s") - F.col("planned_s")).alias("overrun_s"), "first_missed_phase"
    )
