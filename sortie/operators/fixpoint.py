"""Sanitizing to a fixpoint: repeat the sanitize rule on each flight's
surviving frames until a pass drops nothing.

Running passes one by one would take as many passes as a flight has frames
after its first gap, because each pass re-measures the step across the gap
and eats one more frame. The result follows from two ordered scans instead:

* Let g be the first frame (in timestamp order) whose step is at least the
  gap limit. Frames before g keep their steps in every pass, so the first
  pass's verdict on them is final. Every timed frame from g on is eventually
  dropped, because its predecessor is stuck before the gap.
* After the first pass, the surviving frames after g form segments that start
  wherever the step between survivors is at least the limit. Pass p + 1
  drops the p-th frame of every segment, so the passes that drop something
  number one (the first pass) plus the longest segment.

Frames without a timestamp always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.config import MAX_GAP_TICKS
from sortie.operators.cleaning import CHUNK, KEYS, TIEBREAK, frame_deltas, keep_frame
from sortie.operators.ordered import assign_runs, with_neighbour


def sanitize_to_fixpoint(frames: DataFrame, max_gap: float = MAX_GAP_TICKS) -> DataFrame:
    """Frames left when passes stop dropping, with ``passes``: the number of
    passes that dropped at least one frame of their flight."""
    return fixpoint_of_deltas(frame_deltas(frames), max_gap)


def fixpoint_of_deltas(deltas: DataFrame, max_gap: float = MAX_GAP_TICKS) -> DataFrame:
    """:func:`sanitize_to_fixpoint` on the output of ``frame_deltas``, which it
    reads several times: store it first."""
    keys = list(KEYS)
    order = ["timestamp", *TIEBREAK]
    d = deltas.select(*keys, *TIEBREAK, "timestamp", CHUNK, "delta")
    ts, delta = F.col("timestamp"), F.col("delta")
    finite_gap = delta.isNotNull() & ~F.isnan(delta) & (delta >= F.lit(max_gap))
    first_pass_keeps = keep_frame("delta", max_gap)

    per_flight = d.groupBy(*keys).agg(
        F.min(F.when(finite_gap, ts)).alias("_gap_ts"),
        F.count_if(~first_pass_keeps).alias("_first_drops"),
    )
    d = d.join(per_flight, keys)
    timed = ts.isNotNull() & ~F.isnan(ts)
    before_gap = F.col("_gap_ts").isNull() | (ts < F.col("_gap_ts"))

    # Survivors of the first pass after the first gap, and their segments.
    after = d.where(first_pass_keeps & timed & F.col("_gap_ts").isNotNull() & (ts > F.col("_gap_ts"))).select(
        *keys, *TIEBREAK, "timestamp", CHUNK
    )
    after = with_neighbour(after, keys, CHUNK, order, ["timestamp"], "_prev")
    starts = F.col("_prev").isNull() | ((ts - F.col("_prev.timestamp")) >= F.lit(max_gap))
    after = assign_runs(after.withColumn("_start", starts), keys, CHUNK, order, "_start", "timestamp", "_segment")
    segment_sizes = after.groupBy(*keys, CHUNK, "_segment").agg(F.count(F.lit(1)).alias("_n"))
    longest = (
        segment_sizes.groupBy(*keys, "_segment")
        .agg(F.sum("_n").alias("_n"))
        .groupBy(*keys)
        .agg(F.max("_n").alias("_longest"))
    )

    passes = (
        per_flight.join(longest, keys, "left")
        .select(
            *keys,
            (
                (F.col("_first_drops") > F.lit(0)).cast("long") + F.coalesce(F.col("_longest"), F.lit(0))
            ).alias("passes"),
        )
    )
    kept = d.where(ts.isNull() | (first_pass_keeps & (~timed | before_gap))).select(*keys, *TIEBREAK, "timestamp")
    return kept.join(passes, keys).select("flight_id", "frame_seq", "timestamp", "passes")
