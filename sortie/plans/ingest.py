"""Ingest jobs: parse CSV logs, audit their headers, and combine them with
decoded frames into one raw frame table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import new_run_dir
from sortie.operators.cleaning import distinct_frames
from sortie.operators.manifest import latest_manifest
from sortie.schema import FRAME_COLUMNS, LOGGER_COLUMNS
from sortie.sources.csv_logs import header_audit, parse_log_lines
from sortie.sources.tables import read_frames, read_log_lines, read_manifest, write_table

RAW_FRAME_COLUMNS = [*FRAME_COLUMNS, "source"]


def run_csv_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Parse the CSV logs; write the parsed frames and the quarantine of
    rejected flights and invalid lines with their reasons."""
    out_dir = out_dir or new_run_dir(spark, "csv_log_ingest")
    frames, quarantine = parse_log_lines(read_log_lines(spark, data_dir))
    return {
        "quarantine": write_table(quarantine, f"{out_dir}/quarantine"),
        "frames": write_table(frames, f"{out_dir}/parsed_frames"),
    }


def csv_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(run_csv_log_ingest(spark, data_dir)["frames"])


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the CSV parse set aside, with reasons: each invalid data line
    (``comment``, ``field_count``, ``unparsable_field``) and each flight
    rejected whole (``missing_columns:`` and the missing names, sorted)."""
    return spark.read.parquet(run_csv_log_ingest(spark, data_dir)["quarantine"])


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_audit(read_log_lines(spark, data_dir))


def combine_raw_frames(frames: DataFrame, parsed_csv: DataFrame, manifest: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded frames (source ``frames``) and parsed CSV lines (source
    ``csv``, write counter = line number, vehicle from the latest manifest)
    in one table with a common schema. Without ``dedupe``, retry copies stay for
    a later step that removes them anyway."""
    decoded = (distinct_frames(frames) if dedupe else frames).select(*FRAME_COLUMNS).withColumn("source", F.lit("frames"))
    vehicles = latest_manifest(manifest, "vehicle_id")
    from_csv = parsed_csv.join(vehicles, "flight_id", "left").select(
        "flight_id", "vehicle_id", F.col("line_no").alias("frame_seq"), *LOGGER_COLUMNS, F.lit("csv").alias("source")
    )
    return decoded.unionByName(from_csv).select(*RAW_FRAME_COLUMNS)


def all_raw_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined raw frame table, written to a new snapshot and read back."""
    parsed, _ = parse_log_lines(read_log_lines(spark, data_dir))
    combined = combine_raw_frames(read_frames(spark, data_dir), parsed, read_manifest(spark, data_dir))
    path = write_table(combined, f"{new_run_dir(spark, 'all_raw_frames')}/raw_frames")
    return spark.read.parquet(path)
