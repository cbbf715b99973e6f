"""The upload manifest: latest versions, catalog merge and history, and the
reports that join flights to their manifest.

A flight can be uploaded again later with corrections; its row with the
greatest ``uploaded_at`` is current. Rows sharing (flight_id, uploaded_at)
are identical copies. Values are kept exactly as typed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortie.config import TRAUMA_THRESHOLD
from sortie.functions.expressions import nan_to_null
from sortie.operators.cleaning import distinct_frames
from sortie.operators.ordered import assign_runs, running_max
from sortie.schema import MANIFEST_COLUMNS

HISTORY_COLUMNS = [*MANIFEST_COLUMNS, "valid_from", "valid_to", "is_current"]


# Seconds after its expected arrival from which a frame counts as late.
LATE_AFTER_S = 300.0


def latest_manifest(manifest: DataFrame, *columns: str) -> DataFrame:
    """One row per flight: ``flight_id`` and ``columns`` (all when none are
    named) of its latest upload. ``max_by`` aggregates partially before the
    shuffle, so a flight uploaded many times costs one partial row per task,
    and long remarks stay behind unless asked for."""
    cols = [c for c in columns or MANIFEST_COLUMNS if c != "flight_id"]
    latest = manifest.groupBy("flight_id").agg(
        F.max_by(F.struct(*cols), F.col("uploaded_at")).alias("_m")
    )
    return latest.select("flight_id", *[F.col(f"_m.{c}").alias(c) for c in cols])


def merge_catalog(catalog: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Upsert uploads into a catalog: new flights are inserted and older
    versions replaced. Merging the same uploads again, in any order or
    batching, gives the same catalog."""
    rows = uploads.select(*MANIFEST_COLUMNS)
    if catalog is not None:
        rows = catalog.select(*MANIFEST_COLUMNS).unionByName(rows)
    return latest_manifest(rows)


def catalog_history(manifest: DataFrame) -> DataFrame:
    """Every manifest version with its validity interval: valid from its
    upload until the next version's upload; the latest is current. Versions
    of one flight are few, so the per-flight window stays small."""
    versions = manifest.select(*MANIFEST_COLUMNS).dropDuplicates(["flight_id", "uploaded_at"])
    nxt = F.lead("uploaded_at").over(Window.partitionBy("flight_id").orderBy("uploaded_at"))
    return (
        versions.withColumn("valid_from", F.col("uploaded_at"))
        .withColumn("valid_to", nxt)
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*HISTORY_COLUMNS)
    )


def merge_history(history: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Merge new uploads into a history table, closing the previously
    current version of each flight that got a newer one."""
    rows = uploads.select(*MANIFEST_COLUMNS)
    if history is not None:
        rows = history.select(*MANIFEST_COLUMNS).unionByName(rows)
    return catalog_history(rows)


def flight_spans(frames: DataFrame) -> DataFrame:
    """Per flight: least and greatest timestamp and least vehicle id of its
    frames. NaN timestamps are skipped."""
    ts = nan_to_null("timestamp")
    return frames.groupBy("flight_id").agg(
        F.min(ts).alias("t_min"), F.max(ts).alias("t_max"), F.min("vehicle_id").alias("vehicle_id")
    )


def retired_vehicle_flights(manifest: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Flights whose start date falls after the vehicle's retirement or
    before it entered service."""
    m = latest_manifest(manifest, "vehicle_id", "started_at").select("flight_id", "vehicle_id", F.to_date("started_at").alias("day"))
    v = vehicles.select("vehicle_id", "commissioned_on", "retired_on")
    issue = F.when(F.col("day") > F.col("retired_on"), F.lit("after_retirement")).when(
        F.col("day") < F.col("commissioned_on"), F.lit("before_commissioning")
    )
    return (
        m.join(v, "vehicle_id")
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("flight_id", "vehicle_id", "day", "issue")
    )


def duration_check(frames: DataFrame, manifest: DataFrame, tolerance_s: float = 10.0, ticks_per_second: int = 1_000_000) -> DataFrame:
    """Flights whose reported duration differs from the logged time span by
    more than ``tolerance_s`` seconds."""
    spans = flight_spans(distinct_frames(frames))
    logged = (F.col("t_max") - F.col("t_min")) / F.lit(float(ticks_per_second))
    m = latest_manifest(manifest, "duration_s")
    out = spans.join(m, "flight_id").withColumn("logged_s", logged)
    diff = F.col("duration_s") - F.col("logged_s")
    return out.where(F.col("duration_s").isNotNull() & (F.abs(diff) > F.lit(tolerance_s))).select(
        "flight_id", "duration_s", "logged_s", diff.alias("difference_s")
    )


def monthly_flight_hours(frames: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per vehicle and month of the flight's start: flights and logged hours."""
    spans = flight_spans(distinct_frames(frames))
    m = latest_manifest(manifest, "started_at").where(F.col("started_at").isNotNull()).select(
        "flight_id", F.trunc("started_at", "month").alias("month")
    )
    hours = (F.col("t_max") - F.col("t_min")) / F.lit(3.6e9)
    return (
        spans.join(m, "flight_id")
        .groupBy("vehicle_id", "month")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum(hours).alias("flight_hours"))
    )


def _micros(t: str) -> Column:
    """Microseconds since 1970 on the clock that wrote ``t``. Times without a
    zone must not pass through that of the session, whose clock can jump."""
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (days * 24 + F.hour(t)) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), F.col(t)) * 1_000_000).cast("long")


def wall_clock(frames: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each timed frame's wall-clock time: the manifest start plus the whole
    microseconds since the flight's first tick."""
    raw = distinct_frames(frames).select("flight_id", "frame_seq", "timestamp")
    t0 = raw.groupBy("flight_id").agg(F.min(nan_to_null("timestamp")).alias("t0"))
    m = latest_manifest(manifest, "started_at").where(F.col("started_at").isNotNull())
    starts = t0.join(m, "flight_id")
    offset = F.floor(F.col("timestamp") - F.col("t0"))
    return (
        raw.where(F.col("timestamp").isNotNull() & ~F.isnan("timestamp"))
        .join(starts, "flight_id")
        .select("flight_id", "frame_seq", F.timestamp_add("MICROSECOND", offset, F.col("started_at")).alias("wall_time"))
    )


def arrival_lateness(frames: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per timed frame of a flight with a manifest start, ``lateness_s``: how long
    after its expected arrival (start plus tick offset) it was received."""
    raw = distinct_frames(frames).where(F.col("timestamp").isNotNull() & ~F.isnan("timestamp"))
    t0 = raw.groupBy("flight_id").agg(F.min("timestamp").alias("t0"))
    m = latest_manifest(manifest, "started_at").where(F.col("started_at").isNotNull())
    starts = t0.join(m, "flight_id")
    lateness = (
        (_micros("received_at") - _micros("started_at")).cast("double")
        - (F.col("timestamp") - F.col("t0"))
    ) / F.lit(1e6)
    return raw.join(starts, "flight_id").select("flight_id", "frame_seq", lateness.alias("lateness_s"))


def late_arrivals(frames: DataFrame, manifest: DataFrame, late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Per flight with a manifest start: timed frames, frames received more
    than ``late_after_s`` after their expected arrival, and the worst lateness
    in seconds."""
    return arrival_lateness(frames, manifest).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("eligible_frames"),
        F.count_if(F.col("lateness_s") > F.lit(late_after_s)).alias("late_frames"),
        F.max("lateness_s").alias("max_lateness_s"),
    )


def frame_lateness(frames: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    """Per flight, how late its timed frames reached the ground station
    relative to the flight's most punctual frame: a frame's offset is its
    arrival time minus its tick, the flight's base is its least offset, and
    lateness is the offset above the base in seconds. Counts the frames,
    those more than ``late_after_s`` late, and the worst lateness. Needs no
    manifest, so it also works while the manifest has not arrived."""
    raw = distinct_frames(frames).where(nan_to_null("timestamp").isNotNull())
    timed = raw.select(
        "flight_id", (_micros("received_at").cast("double") - F.col("timestamp")).alias("_offset")
    )
    base = timed.groupBy("flight_id").agg(F.min("_offset").alias("_base"))
    lateness = (F.col("_offset") - F.col("_base")) / F.lit(1e6)
    return (
        timed.join(base, "flight_id")
        .withColumn("_late", lateness)
        .groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count_if(F.col("_late") > F.lit(late_after_s)).alias("late_frames"),
            F.max("_late").alias("max_lateness_s"),
        )
    )


def reconcile(manifest: DataFrame, frames: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Flights on one side only: a manifest without data, or data without a
    manifest. Flight ids are reduced to distinct values before the join."""
    listed = manifest.select("flight_id").distinct().withColumn("_listed", F.lit(True))
    data = frames.select("flight_id").unionByName(log_lines.select("flight_id")).distinct().withColumn(
        "_data", F.lit(True)
    )
    both = listed.join(data, "flight_id", "full")
    status = F.when(F.col("_data").isNull(), F.lit("no_data")).when(F.col("_listed").isNull(), F.lit("no_manifest"))
    return both.select("flight_id", status.alias("status")).where(F.col("status").isNotNull())


def shift_sessions(manifest: DataFrame, ground_gap_minutes: float = 30.0) -> DataFrame:
    """Group each vehicle's flights into shifts: a flight joins the current
    shift when it starts less than ``ground_gap_minutes`` after the latest
    end so far. Ordered by start, then flight id; the scan runs in chunks of
    one day of starts, so a busy vehicle spreads over many tasks.

    The latest end so far in the shift equals the latest end of all earlier
    flights of the vehicle whenever durations are not negative."""
    m = latest_manifest(manifest, "vehicle_id", "started_at", "duration_s").where(F.col("started_at").isNotNull() & F.col("duration_s").isNotNull())
    m = m.select(
        "vehicle_id",
        "flight_id",
        "started_at",
        F.timestamp_add("SECOND", F.col("duration_s"), F.col("started_at")).alias("ended_at"),
    ).withColumn("_day", F.datediff(F.to_date("started_at"), F.lit("1970-01-01").cast("date")).cast("long"))
    order = ["started_at", "flight_id"]
    keys = ["vehicle_id"]
    m = running_max(m, keys, "_day", order, "ended_at", "_prior_end", include_current=False)
    shift_ends = F.timestamp_add("SECOND", F.lit(int(round(ground_gap_minutes * 60))), F.col("_prior_end"))
    new_shift = F.col("_prior_end").isNull() | (F.col("started_at") >= shift_ends)
    marker = F.struct("started_at", "flight_id")
    m = assign_runs(m.withColumn("_new", new_shift), keys, "_day", order, "_new", marker, "_shift")
    return m.groupBy("vehicle_id", "_shift").agg(
        F.min("started_at").alias("shift_start"),
        F.max("ended_at").alias("shift_end"),
        F.count(F.lit(1)).alias("flights"),
    ).drop("_shift")


def hard_landing_disagreements(manifest: DataFrame, enriched: DataFrame, trauma: float = TRAUMA_THRESHOLD) -> DataFrame:
    """Flights whose latest remarks and telemetry disagree about a hard
    landing: ``reported`` when the remarks name one in any case,
    ``critical_trauma`` when the peak shock is above ``trauma``. Remarks shrink
    to a flag before the shuffle."""
    flagged = manifest.withColumn("reported", F.coalesce(F.lower("remarks").contains("hard landing"), F.lit(False)))
    peaks = enriched.groupBy("flight_id").agg(F.max(nan_to_null("total_kinetic_shock_g")).alias("max_shock"))
    return (
        latest_manifest(flagged, "reported")
        .join(peaks, "flight_id")
        .withColumn("critical_trauma", F.coalesce(F.col("max_shock") > F.lit(trauma), F.lit(False)))
        .where(F.col("reported") != F.col("critical_trauma"))
        .select("flight_id", "reported", "critical_trauma", "max_shock")
    )
