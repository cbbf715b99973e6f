"""Learned results: held-out accuracy on the tables, features against brute force,
and defined results where there is nothing to learn from."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from sortie.operators import learning
from sortie.plans.common import clean


def test_prediction_quality_counts(spark):
    rows = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1), (2, None)], "labels long, predicted long")
    got = {r.code: (r.frames, r.predicted_frames, r.correct_frames, r.precision, r.recall) for r in learning.prediction_quality(rows).collect()}
    assert got == {0: (2, 1, 1, 1.0, 0.5), 1: (2, 3, 2, 2 / 3, 1.0), 2: (1, 0, 0, None, 0.0)}


def test_relabelling_finds_hidden_codes(spark):
    frames = clean(spark, data_dir("sf0.01"))
    hidden = F.xxhash64("flight_id", "frame_seq") % 10 == 0
    truth = {(r.flight_id, r.frame_seq): r.labels for r in frames.where(hidden & learning.has_standard_code()).collect()}
    masked = frames.withColumn("labels", F.when(~hidden, F.col("labels")))
    got = {(r.flight_id, r.frame_seq): r.likely_labels for r in learning.relabel_unknown(learning.relabel_rows(masked)).collect()}
    right = sum(got[k] == code for k, code in truth.items()) / len(truth)
    assert right > 0.9 > Counter(truth.values()).most_common(1)[0][1] / len(truth)


def test_codes_around_a_frame(spark):
    frames = clean(spark, data_dir("odd")).cache()
    near = {}
    for r in frames.select("flight_id", "frame_seq", "timestamp", "labels").collect():
        near.setdefault((r.flight_id, math.floor(r.timestamp / 250_000.0)), []).append((r.frame_seq, r.labels))
    got = learning.relabel_rows(frames).collect()
    places = {(f, s): b for (f, b), rows in near.items() for s, _ in rows}
    assert len(got) == len(places)
    for r in got:
        b = places[r.flight_id, r.frame_seq]
        around = Counter(code for i in (-1, 0, 1) for s, code in near.get((r.flight_id, b + i), []) if s != r.frame_seq)
        assert [r[f"n_{c}"] for c in range(5)] == [around[c] for c in range(5)]
    frames.unpersist()


def _seconds(spark, rows):
    return spark.createDataFrame(rows, "flight_id long, second_bucket long, err double, shock double, rate double, fault_share double")


def test_forecast_rows_hold_only_the_past(spark):
    seconds = _seconds(spark, [(1, s, float(s), None if s == 3 else 10.0 + s, math.nan, 0.0) for s in range(12) if s != 6])
    windows = spark.createDataFrame([(1, 8_500_000.0), (1, 8_900_000.0)], "flight_id long, start_ts double")
    got = {r.second_bucket: r for r in learning.onset_rows(seconds, windows).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4, 5, 7, 8, 9, 10, 11]
    # Second 8 sees a fault begin, so the five before it foretell one; the flight
    # ends at 11, so nothing is known from 7 on.
    assert {s: r.label for s, r in got.items()} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1, 5: 1} | dict.fromkeys([7, 8, 9, 10, 11])
    gone = learning.MISSING
    assert [got[7][f"err_{i}"] for i in range(5)] == [7.0, gone, 5.0, 4.0, 3.0]
    assert [got[5][f"shock_{i}"] for i in range(5)] == [15.0, 14.0, gone, 12.0, 11.0]
    assert [got[0][f"err_{i}"] for i in range(5)] == [0.0, gone, gone, gone, gone]
    assert got[5].rate_0 == gone


def test_forecast_learns_from_earlier_flights(spark):
    # Made-up flights of 40 seconds; in every other one the error climbs for five
    # seconds before a fault begins at second 30.
    rows = [(f, s, 0.5 if f % 2 and 25 <= s < 30 else 0.01, 9.8, 0.1, 0.0) for f in range(40) for s in range(40)]
    windows = spark.createDataFrame([(f, 30_000_000.0) for f in range(1, 40, 2)], "flight_id long, start_ts double")
    arrivals = spark.createDataFrame([(f, f"2026-01-{1 + f // 2:02d} 00:00:00" if f < 39 else None) for f in range(40)], "flight_id long, arrived_at string")
    got = learning.forecast_onsets(learning.onset_rows(_seconds(spark, rows), windows), arrivals).collect()
    flights = {r.flight_id for r in got}
    assert flights == set(range(min(flights), 40)) and 8 <= len(flights) <= 14
    assert min(r.probability for r in got if r.fault_began) > 0.5 > max(r.probability for r in got if r.fault_began is False)


def test_nothing_to_learn_from(spark):
    frames = clean(spark, data_dir("odd")).withColumn("labels", F.lit(None).cast("long"))
    unknown = learning.relabel_unknown(learning.relabel_rows(frames)).collect()
    assert unknown and all(r.likely_labels is None and r.likely_fault_label is None and r.confidence is None for r in unknown)
    assert learning.classify_faults(learning.classifier_rows(frames)).count() == 0
    assert learning.flight_regimes(_seconds(spark, [])).count() == 0
    same = learning.flight_regimes(_seconds(spark, [(1, s, None, 1.0, 2.0, 0.0) for s in range(4)]))
    assert {r.regime for r in same.collect()} == {0}
