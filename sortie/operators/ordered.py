"""Ordered per-series scans that never put a whole series in one task.

A flight's frames are ordered by logger time, and several rules look at a
frame's neighbour or at everything before it. A plain window partitioned by
flight would send every frame of a flight to one task, and one flight can hold
a large share of all frames. Instead, rows are cut into *chunks*: a column that
never decreases along the order (for time, ``floor(timestamp / chunk)``).
The scan runs inside each ``(keys, chunk)`` window, and only one row per chunk
crosses chunk borders. Chunks in turn are grouped into spans, so the
single-series step sees one row per span.

All functions here are lazy DataFrame transformations built from windows,
aggregates and joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.config import CHUNK_TICKS, CHUNKS_PER_SPAN
from sortie.functions.expressions import col, floor_div

# Chunk of rows whose timestamp is NULL or NaN: they sort after every number.
# Arithmetic on chunk numbers stays well within 64 bits.
LAST_CHUNK = 1 << 62
FIRST_CHUNK = -LAST_CHUNK


def time_chunk(ts: str | Column = "timestamp", chunk_ticks: int = CHUNK_TICKS) -> Column:
    """Chunk number of a timestamp. Equal timestamps share a chunk; NULL and
    NaN go to the last chunk, infinities and numbers too large for a chunk of
    their own to the first or last."""
    ts = col(ts)
    chunk = F.floor(ts / F.lit(float(chunk_ticks))).cast("long")
    within = F.greatest(F.lit(FIRST_CHUNK), F.least(F.lit(LAST_CHUNK), chunk))
    return F.when(ts.isNull() | F.isnan(ts), F.lit(LAST_CHUNK)).otherwise(within)


def _sort(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in order]


def _order_key(order: Sequence[str]) -> Column:
    """A struct that compares like ``ORDER BY order ASC NULLS LAST``."""
    fields = []
    for i, c in enumerate(order):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    return F.struct(*fields)


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    values: Sequence[str],
    out: str,
    direction: str = "previous",
    span: int = CHUNKS_PER_SPAN,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the previous (or next) row of
    the same ``keys`` in ``order`` (ascending, NULL last), or NULL if none.

    ``order`` must be a total order within ``keys``, and ``chunk`` must never
    decrease along it. Keys must not be NULL.

    ``edges`` may give the ``values`` of each chunk's last (or first) row, one
    row per ``keys`` and ``chunk``, where they come cheaper than from ordering
    the rows.
    """
    keys = list(keys)
    previous = direction == "previous"
    shift = F.lag if previous else F.lead
    edge_by = F.max_by if previous else F.min_by
    payload = F.struct(*[F.col(v) for v in values])

    local = df.withColumn(
        "_nb_local", shift(payload).over(Window.partitionBy(*keys, chunk).orderBy(*_sort(order)))
    )

    # The last (or first) row of each chunk, handed to the next (or previous) chunk.
    if edges is None:
        chunks = local.groupBy(*keys, chunk).agg(edge_by(payload, _order_key(order)).alias("_nb_edge"))
    else:
        chunks = edges.select(*keys, chunk, payload.alias("_nb_edge"))
    chunks = chunks.withColumn("_nb_span", floor_div(chunk, span))
    chunks = chunks.withColumn(
        "_nb_in_span",
        shift("_nb_edge").over(Window.partitionBy(*keys, "_nb_span").orderBy(chunk)),
    )
    spans = chunks.groupBy(*keys, "_nb_span").agg(edge_by("_nb_edge", F.col(chunk)).alias("_nb_span_edge"))
    spans = spans.select(
        *keys,
        "_nb_span",
        shift("_nb_span_edge").over(Window.partitionBy(*keys).orderBy("_nb_span")).alias("_nb_across"),
    )
    carry = chunks.join(spans, [*keys, "_nb_span"], "left").select(
        *keys, chunk, F.coalesce("_nb_in_span", "_nb_across").alias("_nb_carry")
    )

    # A row without a neighbour inside its chunk takes the neighbouring chunk's edge.
    return (
        local.join(carry, [*keys, chunk], "left")
        .withColumn(out, F.coalesce("_nb_local", "_nb_carry"))
        .drop("_nb_local", "_nb_carry")
    )


def chunk_prefix(
    chunks: DataFrame,
    keys: Sequence[str],
    chunk: str,
    value: str,
    out: str,
    how: str = "max",
    span: int = CHUNKS_PER_SPAN,
) -> DataFrame:
    """Per chunk row, ``out`` = max (or sum) of ``value`` over all strictly
    earlier chunks of the same keys. ``chunks`` holds one row per chunk."""
    keys = list(keys)
    agg = F.max if how == "max" else F.sum
    c = chunks.withColumn("_cp_span", floor_div(chunk, span))
    before = Window.unboundedPreceding
    c = c.withColumn(
        "_cp_in_span",
        agg(value).over(Window.partitionBy(*keys, "_cp_span").orderBy(chunk).rowsBetween(before, -1)),
    )
    s = c.groupBy(*keys, "_cp_span").agg(agg(value).alias("_cp_total"))
    s = s.select(
        *keys,
        "_cp_span",
        agg("_cp_total").over(Window.partitionBy(*keys).orderBy("_cp_span").rowsBetween(before, -1)).alias(
            "_cp_before"
        ),
    )
    c = c.join(s, [*keys, "_cp_span"], "left")
    if how == "max":
        combined = F.greatest("_cp_in_span", "_cp_before")
    else:
        combined = F.coalesce("_cp_in_span", F.lit(0)) + F.coalesce("_cp_before", F.lit(0))
    return c.withColumn(out, combined).drop("_cp_span", "_cp_in_span", "_cp_before")


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    value: str | Column,
    out: str,
    include_current: bool = True,
    span: int = CHUNKS_PER_SPAN,
) -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same keys up to this
    row in ``order`` (or strictly before it). NULL values are skipped."""
    keys = list(keys)
    value = col(value)
    end = Window.currentRow if include_current else -1
    w = Window.partitionBy(*keys, chunk).orderBy(*_sort(order)).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("_rm_value", value).withColumn("_rm_local", F.max("_rm_value").over(w))
    chunks = local.groupBy(*keys, chunk).agg(F.max("_rm_value").alias("_rm_chunk"))
    chunks = chunk_prefix(chunks, keys, chunk, "_rm_chunk", "_rm_carry", "max", span).drop("_rm_chunk")
    return (
        local.join(chunks, [*keys, chunk], "left")
        .withColumn(out, F.greatest("_rm_local", "_rm_carry"))
        .drop("_rm_value", "_rm_local", "_rm_carry")
    )


def assign_runs(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    is_start: str | Column,
    marker: str | Column,
    out: str,
    span: int = CHUNKS_PER_SPAN,
) -> DataFrame:
    """Gaps and islands: add ``out``, the ``marker`` of the latest row at or
    before this one where ``is_start`` holds. ``marker`` must increase along
    ``order``; every row after the first start then carries its run's id."""
    return running_max(df, keys, chunk, order, F.when(col(is_start), col(marker)), out, True, span)
