"""Cleaning: retry-copy removal, inter-sample deltas, sanitizing, enrichment.

The sanitize rule, per flight in timestamp order (NULL last, then frame_seq):
``delta`` is the step from the previous frame, measured before anything is
dropped. A frame is kept when ``delta`` is NULL (the first frame, and every
frame without a timestamp) or ``0 < delta < max_gap``. So repeated timestamps
and the first frame after a logging gap go; the gap itself stays, which is
why sanitizing the output again can drop more frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.config import CHUNK_TICKS, FRAMES_PER_TASK, MAX_GAP_TICKS, TICKS_PER_SECOND
from sortie.functions.expressions import (
    fault_label,
    is_normal_code,
    operational_status,
    second_bucket,
    shock_magnitude,
)
from sortie.operators.ordered import time_chunk, with_neighbour
from sortie.schema import FRAME_COLUMNS

KEYS = ("flight_id",)
TIEBREAK = ("frame_seq",)
CHUNK = "chunk_id"


def dealt(frames: DataFrame, by: Sequence[str], rows: int | None = None) -> DataFrame:
    """``frames`` with equal ``by`` in one task. More than FRAMES_PER_TASK frames
    go to a number of tasks that follows theirs, so that a task's memory does not
    grow with the table. The number is stated because adaptive execution merges
    partitions whose number is left to the session.

    ``rows`` tells about how many frames there are. Without it they are counted,
    which for a stored table reads only the files' footers."""
    rows = frames.count() if rows is None else rows
    if rows <= FRAMES_PER_TASK:
        return frames.repartition(*by)
    tasks = max(-(-rows // FRAMES_PER_TASK), frames.sparkSession.sparkContext.defaultParallelism)
    return frames.repartition(tasks, *by)


def distinct_frames(frames: DataFrame, keys: Sequence[str] = KEYS, tiebreak: Sequence[str] = TIEBREAK) -> DataFrame:
    """One row per frame: ingestion retries deliver exact copies that share the
    series keys and write counter."""
    return dealt(frames, [*keys, *tiebreak]).dropDuplicates([*keys, *tiebreak])


def chunk_edges(chunked: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The greatest timestamp of each time chunk."""
    return chunked.groupBy(*keys, CHUNK).agg(F.max("timestamp").alias("timestamp"))


def frame_deltas(
    frames: DataFrame,
    keys: Sequence[str] = KEYS,
    tiebreak: Sequence[str] = TIEBREAK,
    chunk_ticks: int = CHUNK_TICKS,
    dedupe: bool = True,
    edges: DataFrame | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Frames with ``prev_timestamp`` and ``delta``: the step from the previous
    frame of the series, ordered by timestamp (NULL last), then ``tiebreak``.
    ``delta`` is NULL on the first frame and wherever a timestamp is NULL.

    Also adds ``chunk_id``, the time chunk the frame was ordered in, which
    later per-second groupings reuse so they need no new shuffle.

    Where ``frames`` are only some chunks of a series, ``edges`` tells the greatest
    ``timestamp`` of each of its chunks (keys, ``chunk_id``). ``rows`` is that of
    :func:`dealt`.
    """
    df = frames.withColumn(CHUNK, time_chunk("timestamp", chunk_ticks))
    # A chunk ends with its greatest timestamp. Copies cannot change that, so it
    # is aggregated straight from the input, before any shuffle.
    edges = chunk_edges(df, keys) if edges is None else edges
    # Copies share their timestamp and so their chunk: one shuffle by chunk serves
    # both their removal and the ordering.
    if dedupe or rows is not None:
        df = dealt(df, [*keys, CHUNK], rows)
    if dedupe:
        df = df.dropDuplicates([*keys, CHUNK, *tiebreak])
    df = with_neighbour(df, keys, CHUNK, ["timestamp", *tiebreak], ["timestamp"], "_prev", edges=edges)
    return (
        df.withColumn("prev_timestamp", F.col("_prev.timestamp"))
        .withColumn("delta", F.col("timestamp") - F.col("prev_timestamp"))
        .drop("_prev")
    )


def keep_frame(delta: str | Column = "delta", max_gap: float = MAX_GAP_TICKS) -> Column:
    """The sanitize rule on a delta: NULL, or strictly between 0 and the gap limit."""
    d = F.col(delta) if isinstance(delta, str) else delta
    return d.isNull() | ((d > F.lit(0)) & (d < F.lit(max_gap)))


def is_duplicate(delta: str = "delta") -> Column:
    return F.coalesce(F.col(delta) == F.lit(0), F.lit(False))


def is_gap(delta: str = "delta", max_gap: float = MAX_GAP_TICKS) -> Column:
    return F.coalesce(F.col(delta) >= F.lit(max_gap), F.lit(False))


def sanitize(
    frames: DataFrame,
    max_gap: float = MAX_GAP_TICKS,
    keys: Sequence[str] = KEYS,
    tiebreak: Sequence[str] = TIEBREAK,
    chunk_ticks: int = CHUNK_TICKS,
    carry: Sequence[str] = (),
    keep_chunk: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Drop repeated-timestamp and post-gap frames, decode the fault code and
    add the shock magnitude.

    Returns the frame columns, ``operational_status`` and
    ``total_kinetic_shock_g`` (the acceleration norm to 4 decimals), plus any
    ``carry`` columns and, with ``keep_chunk``, ``chunk_id``. ``rows`` is that of
    :func:`dealt`.
    """
    deltas = frame_deltas(frames, keys, tiebreak, chunk_ticks, rows=rows)
    return sanitize_deltas(deltas, max_gap, keys, tiebreak, carry, keep_chunk)


def sanitize_deltas(
    deltas: DataFrame,
    max_gap: float = MAX_GAP_TICKS,
    keys: Sequence[str] = KEYS,
    tiebreak: Sequence[str] = TIEBREAK,
    carry: Sequence[str] = (),
    keep_chunk: bool = False,
) -> DataFrame:
    """:func:`sanitize` on the output of :func:`frame_deltas`, so jobs that
    need both the deltas and the sanitized frames order the frames once."""
    base = [c for c in FRAME_COLUMNS if c in deltas.columns]
    extra = [c for c in [*keys, *tiebreak, *carry] if c not in base]
    return deltas.where(keep_frame("delta", max_gap)).select(
        *base,
        *extra,
        operational_status("labels").alias("operational_status"),
        shock_magnitude().alias("total_kinetic_shock_g"),
        *([CHUNK] if keep_chunk else []),
    )


def enrich(sanitized: DataFrame, ticks_per_second: int = TICKS_PER_SECOND) -> DataFrame:
    """Add ``second_bucket`` (floor of ticks per second) and the display
    ``fault_label``. Frames without a usable timestamp are dropped, since they
    belong to no second."""
    ts = F.col("timestamp")
    return sanitized.where(ts.isNotNull() & ~F.isnan(ts)).withColumns(
        {
            "second_bucket": second_bucket("timestamp", ticks_per_second),
            "fault_label": fault_label("labels"),
        }
    )


def clean_frames(frames: DataFrame, max_gap: float = MAX_GAP_TICKS, **kwargs) -> DataFrame:
    """Sanitized, enriched frames keeping ``chunk_id``: the input of triage."""
    return enrich(sanitize(frames, max_gap, keep_chunk=True, **kwargs))


def fault_classes(enriched: DataFrame) -> DataFrame:
    """The distinct fault labels present, alphabetically: the selection choices."""
    return enriched.select("fault_label").distinct().orderBy("fault_label")


def filter_faults(enriched: DataFrame, selected: Sequence[str] | None = None) -> DataFrame:
    """Keep frames whose label is in ``selected`` (exact, case-sensitive).
    ``None`` keeps everything; an empty selection keeps nothing."""
    if selected is None:
        return enriched
    selected = list(selected)
    if not selected:
        return enriched.where(F.lit(False))
    return enriched.where(F.col("fault_label").isin(selected))


def lineage_counts(
    frames: DataFrame, max_gap: float = MAX_GAP_TICKS, keys: Sequence[str] = KEYS, **kwargs
) -> DataFrame:
    """Per series: raw, duplicate, gap, removed and validated frame counts, and
    validated frames with a non-normal code. raw = duplicate + gap + validated."""
    return lineage_of_deltas(frame_deltas(frames, keys, **kwargs), max_gap, keys)


def lineage_of_deltas(d: DataFrame, max_gap: float = MAX_GAP_TICKS, keys: Sequence[str] = KEYS) -> DataFrame:
    """:func:`lineage_counts` on the output of :func:`frame_deltas`."""
    dup = is_duplicate("delta")
    gap = is_gap("delta", max_gap)
    return (
        d.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("raw_records"),
            F.count_if(dup).alias("duplicate_records"),
            F.count_if(gap).alias("gap_records"),
            F.count_if(keep_frame("delta", max_gap) & ~is_normal_code("labels")).alias("anomalous_ticks"),
        )
        .withColumn("removed_records", F.col("duplicate_records") + F.col("gap_records"))
        .withColumn("validated_records", F.col("raw_records") - F.col("removed_records"))
        .select(
            *keys,
            "raw_records",
            "duplicate_records",
            "gap_records",
            "removed_records",
            "validated_records",
            "anomalous_ticks",
        )
    )
