"""Statistics over clean frames: approximate quantiles and distinct counts,
reproducible sampling, robust baselines, outliers, rolling drift, onset
latency and gap-limit sensitivity.

Approximate aggregates are Spark's mergeable sketches, which aggregate
partially before the shuffle, so a hot vehicle or class costs one sketch per
task rather than one task holding its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.config import MAX_GAP_TICKS, TICKS_PER_SECOND
from sortie.functions.expressions import (
    fault_index,
    is_normal_code,
    label_of_index,
    nan_to_null,
    uniform_hash,
)
from sortie.operators.cleaning import frame_deltas, keep_frame

# Quantile sketch accuracy: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def shock_quantiles_by_class(clean: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Per fault label: shocks counted and their approximate quantiles."""
    shock = nan_to_null("total_kinetic_shock_g")
    q = F.percentile_approx(shock, list(probabilities), QUANTILE_ACCURACY)
    agg = clean.where(shock.isNotNull()).groupBy("fault_label").agg(
        F.count(F.lit(1)).alias("record_count"), q.alias("_q")
    )
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return agg.select("fault_label", "record_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def error_p95_by_vehicle(clean: DataFrame, probability: float = 0.95) -> DataFrame:
    """Per vehicle: frames with an error value and the approximate quantile."""
    err = nan_to_null("ErrRP")
    return clean.where(err.isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.percentile_approx(err, probability, QUANTILE_ACCURACY).alias("p95_err"),
    )


def median_period_by_flight(frames: DataFrame) -> DataFrame:
    """Per flight with a positive step: the number of positive steps between
    consecutive frames and their approximate median, in ticks. A 20 Hz log
    has a median near 50,000; zero steps (repeated timestamps) are left out
    so they cannot pull the median down."""
    d = frame_deltas(frames)
    return (
        d.where(F.col("delta") > F.lit(0))
        .groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.percentile_approx("delta", 0.5, QUANTILE_ACCURACY).alias("median_step"),
        )
    )


def distinct_seconds_by_vehicle(clean: DataFrame) -> DataFrame:
    """Per vehicle: distinct flight-seconds. The count is exact: frames are
    first reduced map-side to distinct (vehicle, flight, second) keys, about
    one key per 20 frames, then counted per vehicle with a partial count. A
    HyperLogLog sketch cannot keep a 5% bound on a vehicle with a few dozen
    seconds, where a single register collision already costs more."""
    seconds = clean.select("vehicle_id", "flight_id", "second_bucket").distinct()
    return seconds.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("approx_seconds"))


def sample_frames(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each frame independently with probability ``fraction``. The draw
    hashes the frame's key with the seed, so reruns keep the same frames
    whatever the partitioning, and each class is kept in proportion."""
    draw = uniform_hash("flight_id", "frame_seq", seed=seed)
    return clean.where(draw < F.lit(fraction)).select(
        "flight_id", "frame_seq", "fault_label", "ErrRP", "total_kinetic_shock_g"
    )


def shock_zscore_outliers(clean: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Frames whose shock lies more than ``z_limit`` population standard
    deviations above their vehicle's normal-flight mean. The per-vehicle
    baseline has one row per vehicle."""
    shock = nan_to_null("total_kinetic_shock_g")
    normal = F.when(is_normal_code("labels"), shock)
    base = clean.groupBy("vehicle_id").agg(F.avg(normal).alias("_m"), F.stddev_pop(normal).alias("_s"))
    z = (shock - F.col("_m")) / F.col("_s")
    return (
        clean.where(shock.isNotNull())
        .join(base.where(F.col("_s") > F.lit(0)), "vehicle_id")
        .withColumn("z", z)
        .where(F.col("z") > F.lit(z_limit))
        .select("flight_id", "frame_seq", "vehicle_id", "labels", "total_kinetic_shock_g", "z")
    )


def rolling_error(clean: DataFrame, seconds: int = 5, drift: float = 0.05) -> DataFrame:
    """Per flight-second: mean error over that second and the ``seconds - 1``
    before it, each frame once. Each second's partial sum is sent to the
    seconds it covers and summed there, so no window spans a flight."""
    err = nan_to_null("ErrRP")
    per_second = clean.groupBy("flight_id", "second_bucket").agg(
        F.sum(err).alias("_sum"), F.count(err).alias("_n")
    )
    spread = per_second.select(
        "flight_id",
        F.explode(F.sequence(F.lit(0), F.lit(seconds - 1))).alias("_offset"),
        "second_bucket",
        "_sum",
        "_n",
    ).withColumn("_target", F.col("second_bucket") + F.col("_offset"))
    agg = spread.groupBy("flight_id", "_target").agg(
        F.try_divide(F.sum("_sum"), F.sum("_n")).alias("rolling_err"),
        F.count_if(F.col("_offset") == F.lit(0)).alias("_own"),
    )
    return agg.where(F.col("_own") > F.lit(0)).select(
        "flight_id",
        F.col("_target").alias("second_bucket"),
        "rolling_err",
        F.coalesce(F.col("rolling_err") > F.lit(drift), F.lit(False)).alias("sustained_drift"),
    )


def fault_onset_latency(clean: DataFrame, ticks_per_second: int = TICKS_PER_SECOND) -> DataFrame:
    """Per flight: frames, seconds from the first frame to the first fault
    frame, and that frame's label (NULL without faults)."""
    fault_ts = F.when(~is_normal_code("labels"), F.col("timestamp"))
    agg = clean.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.min("timestamp").alias("_t0"),
        F.min(fault_ts).alias("_onset"),
        F.min_by(fault_index("labels"), fault_ts).alias("_idx"),
    )
    return agg.select(
        "flight_id",
        "frames",
        ((F.col("_onset") - F.col("_t0")) / F.lit(float(ticks_per_second))).alias("onset_s"),
        F.when(F.col("_onset").isNotNull(), label_of_index("_idx")).alias("first_fault_label"),
    )


def gap_limit_sensitivity(frames: DataFrame, limits: Sequence[int] = (100_000, 250_000, 500_000, 1_000_000, 2_000_000)) -> DataFrame:
    """Per flight and gap limit: raw, validated and gap frame counts. One
    pass computes every limit's counts; the result is then unpivoted."""
    d = frame_deltas(frames)
    aggs = [F.count(F.lit(1)).alias("raw_records")]
    for lim in limits:
        aggs.append(F.count_if(keep_frame("delta", lim)).alias(f"v_{lim}"))
        aggs.append(F.count_if(F.coalesce(F.col("delta") >= F.lit(lim), F.lit(False))).alias(f"g_{lim}"))
    wide = d.groupBy("flight_id").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(lim).cast("long").alias("gap_limit"), F.col(f"v_{lim}").alias("v"), F.col(f"g_{lim}").alias("g"))
                for lim in limits
            ]
        )
    )
    return wide.select("flight_id", "raw_records", rows.alias("_r")).select(
        "flight_id",
        F.col("_r.gap_limit").alias("gap_limit"),
        "raw_records",
        F.col("_r.v").alias("validated_records"),
        F.col("_r.g").alias("gap_records"),
    )


def normal_error_values(clean: DataFrame) -> DataFrame:
    """Per vehicle, the tracking errors of normal-flight frames."""
    err = nan_to_null("ErrRP")
    return clean.where(is_normal_code("labels") & err.isNotNull()).select("vehicle_id", err.alias("x"))


def sigma_clip(values: DataFrame, keys: Sequence[str] = ("vehicle_id",), sigmas: float = 3.0) -> DataFrame:
    """Iterative sigma clipping per group of ``x`` values: each round drops
    values with ``|x - mean| > sigmas * sd`` (population sd) and the rounds
    repeat until one drops nothing.

    Every round is one distributed join and aggregation over the surviving
    values, which are checkpointed to the session's checkpoint folder so the
    lineage stays one round long and a lost executor costs one round. A group
    that drops nothing keeps its values, so it stays converged.

    Returns per group: baseline_mean, baseline_sd, kept_values, clip_rounds.
    """
    from sortie.config import work_root

    keys = list(keys)
    work_root(values.sparkSession)

    def stats(v: DataFrame) -> DataFrame:
        return v.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("_n"),
            # Equal values are their own mean, which a rounded average may miss.
            F.when(F.min("x") == F.max("x"), F.min("x")).otherwise(F.avg("x")).alias("_m"),
            F.when(F.min("x") == F.max("x"), F.lit(0.0)).otherwise(F.stddev_pop("x")).alias("_s"),
        )

    vals = values.select(*keys, "x").checkpoint()
    state = stats(vals).withColumn("_rounds", F.lit(0).cast("long")).checkpoint()
    while True:  # ends, since every further round drops a value
        kept = vals.join(state.select(*keys, "_m", "_s"), keys).where(
            F.abs(F.col("x") - F.col("_m")) <= F.lit(sigmas) * F.col("_s")
        )
        kept = kept.select(*keys, "x").checkpoint()
        nxt = stats(kept).select(*keys, F.col("_n").alias("_n2"), F.col("_m").alias("_m2"), F.col("_s").alias("_s2"))
        joined = state.join(nxt, keys, "left")
        changed = F.coalesce(F.col("_n2"), F.lit(0)) < F.col("_n")
        new_state = joined.select(
            *keys,
            F.when(changed, F.col("_n2")).otherwise(F.col("_n")).alias("_n"),
            F.when(changed, F.col("_m2")).otherwise(F.col("_m")).alias("_m"),
            F.when(changed, F.col("_s2")).otherwise(F.col("_s")).alias("_s"),
            (F.col("_rounds") + changed.cast("long")).alias("_rounds"),
            changed.alias("_changed"),
        ).checkpoint()
        any_changed = new_state.where("_changed").limit(1).count() > 0
        state = new_state.drop("_changed")
        vals = kept
        if not any_changed:
            break
    return state.where(F.col("_n") > F.lit(0)).select(
        *keys,
        F.col("_m").alias("baseline_mean"),
        F.col("_s").alias("baseline_sd"),
        F.col("_n").alias("kept_values"),
        F.col("_rounds").alias("clip_rounds"),
    )
