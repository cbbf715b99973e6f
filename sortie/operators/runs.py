"""Run-based reports over each flight's clean frames in time order: fault
windows, label transitions and single-frame label flicker.

These rules need each frame's neighbour. They use the chunked scans of
:mod:`sortie.operators.ordered`, so a long flight is processed in many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.config import CHUNK_TICKS, CHUNKS_PER_SPAN, MAX_GAP_TICKS, TICKS_PER_SECOND
from sortie.functions.expressions import fault_index, floor_div, label_of_index, nan_to_null
from sortie.operators.cleaning import CHUNK, KEYS, TIEBREAK
from sortie.operators.ordered import assign_runs, time_chunk, with_neighbour

NORMAL_INDEX = 0
FREEZE_CODE = 4


def _chunked(frames: DataFrame, chunk_ticks: int) -> DataFrame:
    if CHUNK in frames.columns:
        return frames
    return frames.withColumn(CHUNK, time_chunk("timestamp", chunk_ticks))


def _begins(start: str, max_gap: float) -> Column:
    """Whether a run begins after ``_before``, what precedes this row."""
    before = F.col("_before")
    return before.isNull() | (before["state"] != F.col("state")) | (F.col(start) - before["end_ts"] >= F.lit(max_gap))


def run_parts(
    frames: DataFrame,
    state: Column,
    keys: Sequence[str] = KEYS,
    max_gap: float = MAX_GAP_TICKS,
    chunk_ticks: int = CHUNK_TICKS,
    marked: Column | None = None,
) -> DataFrame:
    """Runs of one ``state`` (a number) inside each time chunk, found in the
    partitioning that cleaning left: keys, chunk_id, start_ts, end_ts, state,
    record_count and marked_count, its frames with ``marked``."""
    order = ["timestamp", *TIEBREAK]
    marked = F.lit(False) if marked is None else marked
    df = _chunked(frames, chunk_ticks).select(*keys, CHUNK, *order, state.alias("state"), marked.alias("_marked"))
    local = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    before = F.lag(F.struct(F.col("timestamp").alias("end_ts"), "state")).over(local)
    df = df.withColumn("_before", before).withColumn("_begins", _begins("timestamp", max_gap).cast("int"))
    df = df.withColumn("_run", F.sum("_begins").over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    return df.groupBy(*keys, CHUNK, "_run").agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.max("state").alias("state"),
        F.count(F.lit(1)).alias("record_count"), F.count_if("_marked").alias("marked_count"),
    ).drop("_run")


def joined_runs(parts: DataFrame, keys: Sequence[str] = KEYS, max_gap: float = MAX_GAP_TICKS) -> DataFrame:
    """Maximal runs in time order from the :func:`run_parts` of all chunks, broken
    by another state or a step of at least ``max_gap``. A chunk has few parts, so
    little is left to order."""
    parts = parts.withColumn("_span", floor_div(CHUNK, CHUNKS_PER_SPAN))
    parts = with_neighbour(parts, keys, "_span", ["start_ts"], ["end_ts", "state"], "_before")
    parts = parts.withColumn("_begins", _begins("start_ts", max_gap))
    parts = assign_runs(parts, keys, "_span", ["start_ts"], "_begins", "start_ts", "_run")
    return parts.groupBy(*keys, "_run").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.max("state").alias("state"),
        F.sum("record_count").alias("record_count"), F.sum("marked_count").alias("marked_count"),
    ).drop("_run")


def label_runs(
    enriched: DataFrame,
    keys: Sequence[str] = KEYS,
    max_gap: float = MAX_GAP_TICKS,
    chunk_ticks: int = CHUNK_TICKS,
) -> DataFrame:
    """Maximal runs of one fault label in time order, broken by a label
    change or a step of at least ``max_gap``; every label, normal included.
    One row per run: keys, start_ts, end_ts, fault index, record_count."""
    runs = joined_runs(run_parts(enriched, fault_index("labels"), keys, max_gap, chunk_ticks), keys, max_gap)
    return runs.select(*keys, "start_ts", "end_ts", F.col("state").alias("fault_index"), "record_count")


def frozen_windows(
    enriched: DataFrame,
    keys: Sequence[str] = KEYS,
    least_ticks: float = TICKS_PER_SECOND,
    max_gap: float = MAX_GAP_TICKS,
    chunk_ticks: int = CHUNK_TICKS,
) -> DataFrame:
    """Stretches of at least ``least_ticks`` in which the tracking error is
    exactly zero, as a frozen controller reports it, whatever the labels say.
    ``freeze_labelled`` counts the frames labelled as a freeze."""
    frozen = F.coalesce(F.col("ErrRP") == F.lit(0), F.lit(False)).cast("long")
    labelled = F.coalesce(F.col("labels") == F.lit(FREEZE_CODE), F.lit(False))
    runs = joined_runs(run_parts(enriched, frozen, keys, max_gap, chunk_ticks, labelled), keys, max_gap)
    long = F.col("end_ts") - F.col("start_ts") >= F.lit(least_ticks)
    return runs.where((F.col("state") == F.lit(1)) & long).select(
        *keys, "start_ts", "end_ts", F.col("record_count").alias("frames"), F.col("marked_count").alias("freeze_labelled")
    )


def lead_in_profile(enriched: DataFrame, windows: DataFrame, lead_ticks: float = 5.0 * TICKS_PER_SECOND) -> DataFrame:
    """Per fault label, the normal frames in the ``lead_ticks`` before its fault
    ``windows`` began: windows, lead-in frames, mean error, mean and peak shock.
    A frame before several windows counts for each.

    Windows and frames meet in time buckets as long as a lead-in, of which each
    lead-in touches two, so the join is on equal keys and no task gets a flight."""
    bucket = lambda ts: F.floor(ts / F.lit(lead_ticks))
    start = F.col("start_ts")
    touched = windows.select(*KEYS, "start_ts", "fault_label", F.explode(F.array_distinct(F.array(bucket(start - F.lit(lead_ticks)), bucket(start)))).alias("_bucket"))
    normal = enriched.where(F.col("labels") == F.lit(0)).select(
        *KEYS, "timestamp", nan_to_null("ErrRP").alias("_err"), nan_to_null("total_kinetic_shock_g").alias("_shock"), bucket(F.col("timestamp")).alias("_bucket")
    )
    inside = (F.col("timestamp") < start) & (F.col("timestamp") >= start - F.lit(lead_ticks))
    leads = touched.join(normal, [*KEYS, "_bucket"]).where(inside).groupBy("fault_label").agg(
        F.count(F.lit(1)).alias("lead_frames"), F.avg("_err").alias("avg_err"), F.avg("_shock").alias("avg_shock"), F.max("_shock").alias("peak_shock")
    )
    counts = windows.groupBy("fault_label").agg(F.count(F.lit(1)).alias("windows"))
    return counts.join(leads, "fault_label", "left").select(
        "fault_label", "windows", F.coalesce("lead_frames", F.lit(0)).alias("lead_frames"), "avg_err", "avg_shock", "peak_shock"
    )


def fault_windows(enriched: DataFrame, keys: Sequence[str] = KEYS, max_gap: float = MAX_GAP_TICKS) -> DataFrame:
    """Fault windows: the runs whose label is not normal flight."""
    return faults_of_runs(label_runs(enriched, keys, max_gap), keys)


def faults_of_runs(runs: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The fault windows among :func:`label_runs`."""
    return runs.where(F.col("fault_index") != F.lit(NORMAL_INDEX)).select(
        *keys, "start_ts", "end_ts", label_of_index("fault_index").alias("fault_label"), "record_count"
    )


def fault_window_stats(windows: DataFrame, ticks_per_second: int = TICKS_PER_SECOND) -> DataFrame:
    """Per fault label: window count, frames, mean and longest duration."""
    duration = (F.col("end_ts") - F.col("start_ts")) / F.lit(float(ticks_per_second))
    return windows.groupBy("fault_label").agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("record_count").alias("total_frames"),
        F.avg(duration).alias("mean_duration_s"),
        F.max(duration).alias("max_duration_s"),
    )


def fault_transitions(enriched: DataFrame, keys: Sequence[str] = KEYS, chunk_ticks: int = CHUNK_TICKS) -> DataFrame:
    """How often each label follows another between neighbouring frames of
    a flight, same labels included."""
    order = ["timestamp", *TIEBREAK]
    df = _chunked(enriched, chunk_ticks).select(*keys, CHUNK, *order, fault_index("labels").alias("_idx"))
    df = with_neighbour(df, keys, CHUNK, order, ["_idx"], "_prev")
    pairs = df.where(F.col("_prev").isNotNull()).groupBy(F.col("_prev._idx").alias("_from"), F.col("_idx").alias("_to"))
    return pairs.agg(F.count(F.lit(1)).alias("transitions")).select(
        label_of_index("_from").alias("from_label"), label_of_index("_to").alias("to_label"), "transitions"
    )


def label_flicker(enriched: DataFrame, keys: Sequence[str] = KEYS, chunk_ticks: int = CHUNK_TICKS) -> DataFrame:
    """Frames whose code differs from both neighbours while the neighbours
    agree; NULL is a code of its own."""
    order = ["timestamp", *TIEBREAK]
    df = _chunked(enriched, chunk_ticks).select(*keys, CHUNK, *order, "labels")
    df = with_neighbour(df, keys, CHUNK, order, ["labels"], "_prev", "previous")
    df = with_neighbour(df, keys, CHUNK, order, ["labels"], "_next", "next")
    p, n, me = F.col("_prev.labels"), F.col("_next.labels"), F.col("labels")
    flicker = F.col("_prev").isNotNull() & F.col("_next").isNotNull() & p.eqNullSafe(n) & ~me.eqNullSafe(p)
    return df.where(flicker).select(*keys, *TIEBREAK, "timestamp", "labels", p.alias("neighbour_labels"))
