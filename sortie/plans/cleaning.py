"""Cleaning jobs: sanitize and export, deltas, previews, enrichment,
selection, quarantine, fixpoint, gap-limit sensitivity and a resumable
batch-by-batch sanitize."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.config import job_dir, new_run_dir
from sortie.operators import audit, cleaning, fixpoint, statistics
from sortie.operators.ordered import chunk_prefix
from sortie.plans.common import clean, materialize, raw_frames, sanitized
from sortie.schema import ENRICHED_COLUMNS, FRAME_COLUMNS, SANITIZED_COLUMNS, SANITIZED_SCHEMA
from sortie.sources.csv_export import export_csv, read_csv_by_name
from sortie.sources.tables import _missing_path, write_table

logger = logging.getLogger(__name__)

# The default selection of the filtering job.
DEFAULT_SELECTION = ["Critical Oscillation", "Avionics Freeze", "Unknown Anomaly"]


def run_sanitize_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Sanitize every flight, write the sanitized table (a new snapshot
    replaces the earlier one), export it as CSV with a header and preview the
    first ten rows by timestamp. Returns paths, the exported row count and
    the preview rows. Without ``out_dir`` the tables lie where the last run over
    the same data folder wrote its own."""
    out_dir = out_dir or job_dir(spark, "sanitize_export", data_dir)
    table = write_table(sanitized(spark, data_dir), f"{out_dir}/sanitized")
    written = spark.read.parquet(table)
    csv_path, exported = export_csv(written, f"{out_dir}/sanitized_csv")
    logger.info("exported %d sanitized frames to %s", exported, csv_path)
    preview = (
        written.orderBy(F.asc_nulls_last("timestamp"), "flight_id", "frame_seq")
        .select("flight_id", "frame_seq", "timestamp", "operational_status", "total_kinetic_shock_g")
        .limit(10)
        .collect()
    )
    return {"table": table, "csv": csv_path, "exported_rows": exported, "preview": preview}


def sanitize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sanitized table written by :func:`run_sanitize_export`."""
    result = run_sanitize_export(spark, data_dir)
    return spark.read.parquet(result["table"]).select(*SANITIZED_COLUMNS)


def inter_sample_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.inter_sample_deltas(raw_frames(spark, data_dir))


def sanitized_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` sanitized frames of each flight by timestamp (NULL
    last), then frame_seq. Each frame's position is its rank within its time
    chunk plus the frames of the flight's earlier chunks, so no window spans
    a flight."""
    s = cleaning.sanitize(raw_frames(spark, data_dir), keep_chunk=True)
    chunk = cleaning.CHUNK
    w = Window.partitionBy("flight_id", chunk).orderBy(F.asc_nulls_last("timestamp"), "frame_seq")
    ranked = s.withColumn("_rank", F.row_number().over(w))
    counts = s.groupBy("flight_id", chunk).agg(F.count(F.lit(1)).alias("_n"))
    before = chunk_prefix(counts, ["flight_id"], chunk, "_n", "_before", "sum")
    # Only chunks that start before the n-th frame can contribute.
    before = before.where(F.col("_before") < F.lit(n)).select("flight_id", chunk, "_before")
    return (
        ranked.where(F.col("_rank") <= F.lit(n))
        .join(before, ["flight_id", chunk])
        .where(F.col("_rank") + F.col("_before") <= F.lit(n))
        .select("flight_id", "frame_seq", "timestamp", "operational_status", "total_kinetic_shock_g")
    )


def enrich_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(spark, data_dir).select(*ENRICHED_COLUMNS)


def fault_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fault_classes(clean(spark, data_dir))


def filter_fault_classes(
    spark: SparkSession, data_dir: str, selected: Sequence[str] | None = tuple(DEFAULT_SELECTION)
) -> DataFrame:
    return cleaning.filter_faults(clean(spark, data_dir), selected).select(
        "flight_id", "frame_seq", "timestamp", "second_bucket", "fault_label", "ErrRP"
    )


def run_frame_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Write the quarantine table (frames failing a rule, with the first
    rule failed) and the valid-frames table."""
    out_dir = out_dir or new_run_dir(spark, "frame_quarantine")
    checked = audit.quarantine_reason(raw_frames(spark, data_dir))
    bad = write_table(checked.where(F.col("reason").isNotNull()).select("flight_id", "frame_seq", "reason"), f"{out_dir}/quarantine")
    good = write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{out_dir}/valid_frames")
    return {"quarantine": bad, "valid": good}


def frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_frame_quarantine(spark, data_dir)["quarantine"])


def sanitize_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixpoint table, written to a new snapshot and read back."""
    out_dir = new_run_dir(spark, "sanitize_to_fixpoint")
    deltas = cleaning.frame_deltas(raw_frames(spark, data_dir)).select("flight_id", "frame_seq", "timestamp", cleaning.CHUNK, "delta")
    return materialize(fixpoint.fixpoint_of_deltas(materialize(deltas, f"{out_dir}/deltas")), f"{out_dir}/fixpoint")


def gap_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.gap_limit_sensitivity(raw_frames(spark, data_dir))


def sanitized_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sanitized frames as CSV with a header, read them back by
    header name with the declared types, and check the row count."""
    out_dir = new_run_dir(spark, "sanitized_csv_reload")
    table = write_table(sanitized(spark, data_dir), f"{out_dir}/sanitized")
    path, exported = export_csv(spark.read.parquet(table), f"{out_dir}/csv")
    back = read_csv_by_name(spark, path, SANITIZED_SCHEMA)
    read = back.count()
    if read != exported:
        raise RuntimeError(f"CSV round trip lost rows: wrote {exported}, read {read}")
    return back


# Resumable sanitize ---------------------------------------------------------


def _done_flights(spark: SparkSession, out_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{out_dir}/progress")
    except Exception as err:
        if _missing_path(err):
            return None
        raise


def _flight_marks(frames: DataFrame) -> DataFrame:
    """Per flight a row count and a sum of row hashes, which tell whether its
    frames are still those that were sanitized."""
    mark = F.sum(F.xxhash64(*FRAME_COLUMNS).cast("decimal(38,0)"))
    return frames.groupBy("flight_id").agg(F.count(F.lit(1)).alias("rows"), mark.alias("mark"))


def run_incremental_sanitize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 8, max_batches: int | None = None
) -> int:
    """Sanitize flights batch by batch. Flights are assigned to batches by a
    hash of their id. Each batch writes its rows to a fresh attempt folder,
    then records the attempt and its flights in the progress table; readers
    take only recorded attempts, so a run stopped at any point leaves no
    partial flight. A later run redoes only flights that are not recorded or
    got other frames since. Returns the number of batches done in this run."""
    out_dir = out_dir or job_dir(spark, "incremental_sanitize", data_dir)
    frames = raw_frames(spark, data_dir)
    todo = _flight_marks(frames).withColumn("batch", F.pmod(F.xxhash64("flight_id"), F.lit(batches)))
    done = _done_flights(spark, out_dir)
    if done is not None:
        todo = todo.join(done.select("flight_id", "rows", "mark"), ["flight_id", "rows", "mark"], "left_anti")
    todo = materialize(todo, f"{new_run_dir(spark, 'incremental_sanitize')}/todo")
    pending = sorted(r.batch for r in todo.select("batch").distinct().collect())[:max_batches]
    for b in pending:
        flights = todo.where(F.col("batch") == F.lit(b)).drop("batch")
        attempt = uuid.uuid4().hex
        received = flights.agg(F.sum("rows")).first()[0]
        rows = cleaning.sanitize(frames.join(flights, "flight_id", "left_semi"), rows=received).withColumn("attempt", F.lit(attempt))
        rows.write.mode("errorifexists").parquet(f"{out_dir}/parts/{attempt}")
        record = flights.withColumns({"attempt": F.lit(attempt), "recorded_at": F.lit(time.time_ns())})
        record.write.mode("append").parquet(f"{out_dir}/progress")
    return len(pending)


def read_incremental(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sanitized table assembled from each flight's last recorded attempt."""
    done = _done_flights(spark, out_dir)
    if done is None:
        return spark.createDataFrame([], SANITIZED_SCHEMA)
    owner = done.groupBy("flight_id").agg(F.max_by("attempt", "recorded_at").alias("attempt"))
    # One attempt id per batch, so this list is as long as the batch count.
    attempts = sorted(r.attempt for r in owner.select("attempt").distinct().collect())
    rows = spark.read.parquet(*[f"{out_dir}/parts/{a}" for a in attempts])
    return rows.join(owner, ["flight_id", "attempt"], "left_semi").select(*SANITIZED_COLUMNS)


def incremental_sanitize_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Go on with the batch-by-batch sanitize of this data folder, in one run of
    a single batch and one of all that are left, and return the whole table."""
    out_dir = job_dir(spark, "incremental_sanitize", data_dir)
    run_incremental_sanitize(spark, data_dir, out_dir, max_batches=1)
    run_incremental_sanitize(spark, data_dir, out_dir)
    return read_incremental(spark, out_dir)
