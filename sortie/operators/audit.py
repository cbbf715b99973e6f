"""Audits of raw frames before cleaning: code mix, sampling statistics,
repeated timestamps, gaps, data quality, write-order anomalies and
quarantine.

Raw means before the sanitize rule, but after collapsing retry copies: rows
that share (flight_id, frame_seq) are one frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.config import MAX_GAP_TICKS, TICKS_PER_SECOND
from sortie.functions.expressions import (
    floor_div,
    nan_to_null,
    round_half_away,
    squared_norm,
    status_display_label,
)
from sortie.operators.cleaning import KEYS, TIEBREAK, distinct_frames, frame_deltas, is_gap
from sortie.operators.ordered import running_max
from sortie.schema import SENSOR_COLUMNS, STANDARD_STATUSES, UNKNOWN_STATUS

# Frames per write-counter chunk when scanning a flight in write order.
SEQ_CHUNK = 4096


def label_distribution(frames: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per fault code over raw frames: count, share of all frames (2 dp),
    mean errors (4 dp) and peak acceleration norm (4 dp). NULL and each
    unknown code are their own groups; NaN counts as NULL. The square root is
    taken once per group, on the largest squared norm."""
    raw = distinct_frames(frames)
    grouped = raw.groupBy(*keys, "labels").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.avg(nan_to_null("ErrRP")).alias("_err"),
        F.avg(nan_to_null("ErrYaw")).alias("_yaw"),
        F.max(nan_to_null(squared_norm("abAccX", "abAccY", "abAccZ"))).alias("_sq"),
    )
    # One row per code (per series), so this total sees a handful of rows.
    total = F.sum("record_count").over(Window.partitionBy(*keys))
    return grouped.select(
        *keys,
        "labels",
        "record_count",
        round_half_away(F.col("record_count") * F.lit(100.0) / total, 2).alias("percentage"),
        round_half_away("_err", 4).alias("avg_rp_error"),
        round_half_away("_yaw", 4).alias("avg_yaw_error"),
        round_half_away(F.sqrt("_sq"), 4).alias("max_total_shock_g"),
    ).orderBy(*keys, F.asc_nulls_last("labels"))


def flight_label_distribution(frames: DataFrame) -> DataFrame:
    """Per flight and code: frame count and share of the flight's frames."""
    return label_distribution(frames, KEYS).select("flight_id", "labels", "record_count", "percentage")


def _sampling_statistics() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_sampled_records"),
        F.min("delta").alias("min_time_gap_ms"),
        F.max("delta").alias("max_time_gap_ms"),
        round_half_away(F.avg("delta"), 2).alias("avg_sensor_period_ms"),
    ]


def timing_audit(frames: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Sampling statistics per flight: frames, least and greatest step, and
    the mean step (2 dp). Steps stay in ticks despite the column names."""
    return frame_deltas(frames, keys).groupBy(*keys).agg(*_sampling_statistics())


def fleet_timing_audit(frames: DataFrame) -> DataFrame:
    """:func:`timing_audit` of all flights in one row. Steps are taken within
    flights, never from one flight to the next."""
    return frame_deltas(frames).agg(*_sampling_statistics())


def inter_sample_deltas(frames: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each frame's step from its predecessor within its flight."""
    return frame_deltas(frames, keys).select(*keys, *TIEBREAK, "timestamp", F.col("delta").alias("delta_ticks"))


def status_distribution(spark: SparkSession, sanitized: DataFrame) -> DataFrame:
    """Sanitized frames per status. The five standard statuses always appear,
    with 0 when absent; the unknown status only when present."""
    counts = sanitized.groupBy("operational_status").agg(F.count(F.lit(1)).alias("record_count"))
    standard = spark.createDataFrame(
        [(s, 0) for s in STANDARD_STATUSES.values()], "operational_status string, record_count long"
    )
    return (
        counts.unionByName(standard)
        .groupBy("operational_status")
        .agg(F.sum("record_count").cast("long").alias("record_count"))
    )


def repeated_timestamps(frames: DataFrame) -> DataFrame:
    """Logger timestamps held by two or more frames of a flight, with the
    number of distinct payloads among them (NULL equals NULL, NaN equals NaN)
    and their least write counter."""
    raw = distinct_frames(frames).where(F.col("timestamp").isNotNull())
    payload = F.struct(*[F.col(c) for c in [*SENSOR_COLUMNS, "labels"]])
    return (
        raw.groupBy("flight_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("frame_count"),
            F.count_distinct(payload).alias("payload_variants"),
            F.min("frame_seq").alias("first_frame_seq"),
        )
        .where(F.col("frame_count") >= F.lit(2))
    )


def blackouts(frames: DataFrame, max_gap: float = MAX_GAP_TICKS, ticks_per_second: int = TICKS_PER_SECOND) -> DataFrame:
    """Every step of at least ``max_gap`` ticks, with its start, end and length."""
    d = frame_deltas(frames)
    return d.where(is_gap("delta", max_gap)).select(
        "flight_id",
        F.col("prev_timestamp").alias("gap_start_ts"),
        F.col("timestamp").alias("gap_end_ts"),
        F.col("delta").alias("gap_ticks"),
        (F.col("delta") / F.lit(float(ticks_per_second))).alias("gap_seconds"),
    )


def sensor_quality(frames: DataFrame) -> DataFrame:
    """Per flight: frames, retry copies, NULL timestamps, NaN cells, NULL
    sensor cells, NULL and unknown codes."""
    copies = frames.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_rows"))
    raw = distinct_frames(frames)
    nan_cells = sum(F.isnan(c).cast("long") for c in ["timestamp", *SENSOR_COLUMNS])
    null_cells = sum(F.col(c).isNull().cast("long") for c in SENSOR_COLUMNS)
    labels = F.col("labels")
    per_flight = raw.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"),
        F.sum(nan_cells).alias("nan_values"),
        F.sum(null_cells).alias("null_sensor_values"),
        F.count_if(labels.isNull()).alias("null_labels"),
        F.count_if(labels.isNotNull() & ~labels.between(0, 4)).alias("unknown_labels"),
    )
    return per_flight.join(copies, "flight_id").select(
        "flight_id",
        "frames",
        (F.col("_rows") - F.col("frames")).alias("retry_copies"),
        "null_timestamps",
        "nan_values",
        "null_sensor_values",
        "null_labels",
        "unknown_labels",
    )


def out_of_order_frames(frames: DataFrame, seq_chunk: int = SEQ_CHUNK) -> DataFrame:
    """Frames with a timestamp below the greatest timestamp of any frame the
    logger wrote before them. The write-order scan runs in chunks of the
    write counter, so a long flight spreads over many tasks."""
    raw = distinct_frames(frames).select("flight_id", "frame_seq", "timestamp")
    raw = raw.withColumn("_seq_chunk", floor_div("frame_seq", seq_chunk))
    scanned = running_max(
        raw, KEYS, "_seq_chunk", ["frame_seq"], nan_to_null("timestamp"), "prior_max_timestamp", include_current=False
    )
    return scanned.where(
        F.col("timestamp").isNotNull() & (nan_to_null("timestamp") < F.col("prior_max_timestamp"))
    ).select("flight_id", "frame_seq", "timestamp", "prior_max_timestamp")


def decode_statuses(frames: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Per distinct raw code: frames, the stored status for it (else the
    unknown status) and its display label. Codes are counted first, so the
    dictionary joins a handful of rows."""
    counts = distinct_frames(frames).groupBy("labels").agg(F.count(F.lit(1)).alias("record_count"))
    joined = counts.join(status_codes, counts["labels"] == status_codes["code"], "left")
    status = F.coalesce(F.col("status"), F.lit(UNKNOWN_STATUS))
    return joined.select(
        "labels",
        "record_count",
        status.alias("operational_status"),
        status_display_label(status).alias("fault_label"),
    )


def quarantine_reason(frames: DataFrame) -> DataFrame:
    """Frames with the first rule they fail, or NULL: a missing timestamp, a
    NaN sensor value, then a non-standard code. NULL sensor values alone
    fail nothing."""
    labels = F.col("labels")
    any_nan = F.lit(False)
    for c in SENSOR_COLUMNS:
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
    reason = (
        F.when(F.col("timestamp").isNull(), F.lit("null_timestamp"))
        .when(any_nan, F.lit("nan_value"))
        .when(labels.isNull() | ~labels.between(0, 4), F.lit("unknown_code"))
    )
    return distinct_frames(frames).withColumn("reason", reason)
