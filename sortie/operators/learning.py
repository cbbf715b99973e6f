"""Models learned from the frames: fault classes from sensor values, likely codes
for frames without a known one, recurring flight conditions, and faults about to
begin.

The models are Spark's own distributed learners. Their features are built from
columns, seconds and short time buckets, so no task holds a flight, and only the
fitted model and a few totals reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortie.config import TICKS_PER_SECOND
from sortie.functions.expressions import is_normal_code, label_of_index, nan_to_null, squared_norm, uniform_hash
from sortie.operators.cleaning import dealt
from sortie.schema import STANDARD_STATUSES

CODES = sorted(STANDARD_STATUSES)
# Values are held within this range; a missing value lies below all others, where a
# tree can tell it apart.
LARGEST = 1e6
MISSING = -2e6

SECOND_MEASURES = ("err", "shock", "rate")


def _feature(value: Column) -> Column:
    value = nan_to_null(value.cast("double"))
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), value)))


def body_rate() -> Column:
    """Size of the body rate vector."""
    return F.sqrt(squared_norm("abGyrX", "abGyrY", "abGyrZ"))


def sensor_features() -> dict[str, Column]:
    """What a frame's own sensors tell about its state, by feature name."""
    turn = F.abs(F.col("Yaw") - F.col("DesYaw")) % F.lit(360.0)
    features = {
        "f_err_rp": F.col("ErrRP"),
        "f_err_yaw": F.col("ErrYaw"),
        "f_roll_off": F.abs(F.col("Roll") - F.col("DesRoll")),
        "f_pitch_off": F.abs(F.col("Pitch") - F.col("DesPitch")),
        "f_yaw_off": F.least(turn, F.lit(360.0) - turn),
        "f_shock": F.col("total_kinetic_shock_g"),
        "f_rate": body_rate(),
    }
    features |= {f"f_{c}": F.col(c) for c in ("abAccX", "abAccY", "abAccZ", "abGyrX", "abGyrY", "abGyrZ")}
    return {name: _feature(value) for name, value in features.items()}


def has_standard_code(labels: str = "labels") -> Column:
    return F.coalesce(F.col(labels).isin(CODES), F.lit(False))


def held_out(share: float, seed: int) -> Column:
    """Whether a flight is kept from training; all its frames go the same way."""
    return uniform_hash("flight_id", seed=seed) < F.lit(share)


def forest_predictions(
    train: DataFrame, rows: DataFrame, features: Sequence[str], classes: int, balanced: bool, seed: int, trees: int = 20, depth: int = 8
) -> DataFrame:
    """``rows`` with ``_p``, the probability of each class, from a random forest
    fitted to the ``label`` of ``train``. With ``balanced``, every class has the
    same weight in training, however rare. NULL where there is nothing to learn from.
    """
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}  # one row a class
    if not counts:
        return rows.withColumn("_p", F.lit(None).cast("array<double>"))
    weight = F.lit(1.0)
    if balanced:
        for label, n in counts.items():
            weight = F.when(F.col("label") == F.lit(label), F.lit(sum(counts.values()) / (len(counts) * n))).otherwise(weight)
    # Classes that training lacks still have their place among the probabilities.
    named = {"ml_attr": {"type": "nominal", "name": "label", "vals": [str(i) for i in range(classes)]}}
    vectors = VectorAssembler(inputCols=list(features), outputCol="_features")
    train = vectors.transform(train).select(F.col("label").cast("double").alias("label", metadata=named), "_features", weight.alias("_weight"))
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="label", weightCol="_weight", probabilityCol="_probability",
        predictionCol="_prediction", rawPredictionCol="_raw", numTrees=trees, maxDepth=depth, seed=seed,
    )
    scored = forest.fit(train).transform(vectors.transform(rows))
    return scored.withColumn("_p", vector_to_array("_probability")).drop("_features", "_probability", "_prediction", "_raw")


def _likeliest() -> dict[str, Column]:
    return {
        "predicted": (F.array_position("_p", F.array_max("_p")) - F.lit(1)).cast("long"),
        "confidence": F.array_max("_p"),
    }


def classifier_rows(clean: DataFrame) -> DataFrame:
    """Clean frames with a standard code, reduced to what the classifier needs."""
    return clean.where(has_standard_code()).select("flight_id", "frame_seq", F.col("labels").alias("label"), *[v.alias(k) for k, v in sensor_features().items()])


def classify_faults(rows: DataFrame, share: float = 0.2, seed: int = 11) -> DataFrame:
    """Learns fault codes from single frames' sensor values on most flights and
    predicts those of the other ``share`` of flights, from :func:`classifier_rows`.

    Returns per frame of a held-out flight: ``labels`` as logged, ``predicted`` and
    its ``confidence``; both are NULL if no flight is left to learn from.
    """
    out = held_out(share, seed)
    scored = forest_predictions(rows.where(~out), rows.where(out), list(sensor_features()), len(CODES), True, seed)
    return scored.select("flight_id", "frame_seq", F.col("label").alias("labels"), *[v.alias(k) for k, v in _likeliest().items()])


def prediction_quality(predictions: DataFrame) -> DataFrame:
    """Per fault code: frames with it, frames predicted to have it, frames where
    both agree, and the precision and recall that follow."""
    sides = predictions.select(F.explode(F.array(
        F.struct(F.col("labels").alias("code"), F.lit(1).alias("real"), F.lit(0).alias("said"), F.lit(0).alias("both")),
        F.struct(F.col("predicted").alias("code"), F.lit(0).alias("real"), F.lit(1).alias("said"), (F.col("labels") == F.col("predicted")).cast("int").alias("both")),
    )).alias("s")).select("s.*").where("code is not null")
    sums = sides.groupBy("code").agg(F.sum("real").alias("frames"), F.sum("said").alias("predicted_frames"), F.sum("both").alias("correct_frames"))
    return sums.withColumns({"precision": F.try_divide("correct_frames", "predicted_frames"), "recall": F.try_divide("correct_frames", "frames")})


def relabel_rows(clean: DataFrame, near_ticks: int = TICKS_PER_SECOND // 4, n_frames: int | None = None) -> DataFrame:
    """Clean frames with their sensor features and, per standard code, how many
    frames around them carry it: those in the same bucket of ``near_ticks`` and the
    two beside it, the frame itself left out. ``n_frames`` is about how many frames
    there are; without it they are counted."""
    codes = {c: F.col("labels") == F.lit(c) for c in CODES}
    bucket = F.floor(F.col("timestamp") / F.lit(float(near_ticks)))
    frames = clean.select("flight_id", "frame_seq", "labels", bucket.alias("_bucket"), *[v.alias(k) for k, v in sensor_features().items()])
    counts = frames.groupBy("flight_id", "_bucket").agg(*[F.count_if(is_code).alias(f"n_{c}") for c, is_code in codes.items()])
    reach = F.explode(F.array(*[F.col("_bucket") + F.lit(i) for i in (-1, 0, 1)])).alias("_bucket")
    around = counts.select("flight_id", reach, *[f"n_{c}" for c in CODES]).groupBy("flight_id", "_bucket").agg(*[F.sum(f"n_{c}").alias(f"n_{c}") for c in CODES])
    others = {f"n_{c}": (F.col(f"n_{c}") - F.coalesce(is_code, F.lit(False)).cast("long")).cast("double") for c, is_code in codes.items()}
    frames = dealt(frames, ["flight_id", "_bucket"], n_frames)
    return frames.join(around, ["flight_id", "_bucket"]).withColumns(others).drop("_bucket")


def relabel_unknown(rows: DataFrame, seed: int = 12) -> DataFrame:
    """The likeliest standard code of every frame whose own code is unknown or
    missing, learned from all other frames of :func:`relabel_rows`.

    Returns ``flight_id``, ``frame_seq``, ``labels`` as logged, ``likely_labels``,
    its display ``likely_fault_label`` and ``confidence``, NULL if no frame at all
    has a standard code.
    """
    known = has_standard_code()
    features = [*sensor_features(), *[f"n_{c}" for c in CODES]]
    scored = forest_predictions(rows.where(known).withColumn("label", F.col("labels")), rows.where(~known), features, len(CODES), False, seed)
    likely = _likeliest()
    return scored.select("flight_id", "frame_seq", "labels", likely["predicted"].alias("likely_labels"), likely["confidence"].alias("confidence")).select(
        "flight_id", "frame_seq", "labels", "likely_labels",
        F.when(F.col("likely_labels").isNotNull(), label_of_index("likely_labels")).alias("likely_fault_label"), "confidence",
    )


def second_measures(clean: DataFrame) -> DataFrame:
    """Per flight-second: mean tracking error, peak shock, mean body rate and the
    share of its frames that are not normal flight."""
    return clean.groupBy("flight_id", "second_bucket").agg(
        F.avg(nan_to_null("ErrRP")).alias("err"),
        F.max(nan_to_null("total_kinetic_shock_g")).alias("shock"),
        F.avg(nan_to_null(body_rate())).alias("rate"),
        F.avg((~is_normal_code("labels")).cast("double")).alias("fault_share"),
    )


def flight_regimes(seconds: DataFrame, regimes: int = 6, seed: int = 13) -> DataFrame:
    """Groups the flight-seconds of :func:`second_measures` into recurring operating
    conditions by k-means over error, shock and body rate.

    The measures spread over orders of magnitude, so they enter as logarithms scaled
    to mean 0 and deviation 1; a missing one counts as average. Returns the measures
    and ``regime``, numbered from the calmest (0) up. There are fewer regimes than
    asked for if fewer different seconds exist.
    """
    level = {m: F.log1p(F.least(F.lit(LARGEST), F.abs(F.col(m)))) for m in SECOND_MEASURES}
    totals = seconds.agg(*[f(v).alias(f"{n}_{m}") for m, v in level.items() for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    scaled: Mapping[str, Column] = {
        f"_{m}": F.coalesce((v - F.lit(totals[f"mean_{m}"])) / F.lit(totals[f"sd_{m}"] or 1.0), F.lit(0.0)) for m, v in level.items()
    }
    out = ["flight_id", "second_bucket", *SECOND_MEASURES]
    if seconds.isEmpty():
        return seconds.select(*out, F.lit(None).cast("long").alias("regime"))
    points = VectorAssembler(inputCols=list(scaled), outputCol="_point").transform(seconds.withColumns(scaled))
    model = KMeans(featuresCol="_point", predictionCol="_cluster", k=regimes, seed=seed).fit(points)
    centres = [tuple(c) for c in model.clusterCenters()]
    by_calm = sorted(range(len(centres)), key=lambda i: (sum(centres[i]), centres[i]))
    numbers = F.array(*[F.lit(by_calm.index(i)).cast("long") for i in range(len(centres))])
    return model.transform(points).select(*out, F.get(numbers, F.col("_cluster")).alias("regime"))


def onset_rows(seconds: DataFrame, windows: DataFrame, ahead: int = 5, history: int = 5) -> DataFrame:
    """Per flight-second, the measures of it and the ``history - 1`` seconds before,
    and ``label``: 1 if a fault window begins in the ``ahead`` seconds after it, else
    0, or NULL if the flight ends before those seconds are over, since the ends of
    flights would otherwise count only where a fault begins. Nothing later than the
    second itself enters the measures."""
    measures = [*SECOND_MEASURES, "fault_share"]
    second = F.col("second_bucket")
    sent = seconds.select("flight_id", F.explode(F.sequence(F.lit(0), F.lit(history - 1))).alias("_ago"), "second_bucket", *measures)
    past = sent.groupBy("flight_id", (second + F.col("_ago")).alias("second_bucket")).agg(
        F.count_if(F.col("_ago") == F.lit(0)).alias("_own"),
        *[F.max(F.when(F.col("_ago") == F.lit(i), F.col(m))).alias(f"{m}_{i}") for m in measures for i in range(history)],
    )
    past = past.where("_own > 0").select("flight_id", "second_bucket", *[_feature(F.col(c)).alias(c) for c in onset_features(history)])
    begun = F.floor(F.col("start_ts") / F.lit(float(TICKS_PER_SECOND)))
    onsets = windows.select("flight_id", F.explode(F.sequence(begun - F.lit(ahead), begun - F.lit(1))).alias("second_bucket")).distinct().withColumn("_begins", F.lit(1))
    ends = seconds.groupBy("flight_id").agg(F.max("second_bucket").alias("_end"))
    label = F.when(second + F.lit(ahead) <= F.col("_end"), F.coalesce("_begins", F.lit(0))).cast("long")
    return past.join(onsets, ["flight_id", "second_bucket"], "left").join(ends, "flight_id").withColumn("label", label).drop("_begins", "_end")


def onset_features(history: int = 5) -> list[str]:
    return [f"{m}_{i}" for m in (*SECOND_MEASURES, "fault_share") for i in range(history)]


def forecast_onsets(rows: DataFrame, arrivals: DataFrame, past_share: float = 0.7, seed: int = 14) -> DataFrame:
    """Learns from the flights that arrived first and forecasts the later ones.

    ``rows`` come from :func:`onset_rows`, ``arrivals`` (flight_id, arrived_at) tell
    the order of flights; those without a time count as later. Returns per second of
    a later flight the ``probability`` that a fault begins soon, NULL without past
    flights, and what came true as ``fault_began``, NULL if the flight ended before.
    """
    arrived = F.col("arrived_at").cast("timestamp").cast("double")
    limit = arrivals.agg(F.percentile_approx(arrived, past_share, 10_000)).first()[0]
    past = F.coalesce(arrived <= F.lit(limit), F.lit(False))
    rows = rows.join(arrivals.select("flight_id", past.alias("_past")), "flight_id")
    scored = forest_predictions(rows.where("_past and label is not null"), rows.where("not _past"), onset_features(), 2, False, seed)
    return scored.select("flight_id", "second_bucket", F.get("_p", F.lit(1)).alias("probability"), F.col("label").cast("boolean").alias("fault_began"))
