"""Sanitizes a folder of raw CSV flight logs into a folder of sanitized CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortie.config import MAX_GAP_TICKS, job_dir
from sortie.operators.cleaning import frame_deltas, sanitize_deltas
from sortie.schema import LOGGER_COLUMNS, SANITIZED_SCHEMA
from sortie.sources.csv_export import export_csv, read_csv_by_name
from sortie.sources.csv_folder import FLIGHT_PATTERN, read_log_folder
from sortie.sources.csv_logs import parse_log_lines
from sortie.sources.tables import write_table

logger = logging.getLogger(__name__)

FOLDER_SCHEMA = T.StructType([f for f in SANITIZED_SCHEMA.fields if f.name not in ("vehicle_id", "frame_seq")])


def run_sanitize_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None, max_gap: float = MAX_GAP_TICKS, flight_pattern: str = FLIGHT_PATTERN
) -> dict:
    """Read every log under ``folder``, set aside bad files and lines with a
    reason, drop repeated-timestamp and post-gap frames file by file, and write
    what is left as CSV with a header. The output replaces that of the last run
    over the same folder. Returns the paths of the CSV and of the quarantine
    table (log, line_no, reason) and the exported row count."""
    out_dir = out_dir or job_dir(spark, "sanitize_folder", folder)
    lines = read_log_folder(spark, folder, f"{out_dir}/lines", flight_pattern)
    # The parser keeps logs apart by flight; here each file is one.
    frames, quarantine = parse_log_lines(lines.select(F.col("log").alias("flight_id"), "line_no", "line"))
    bad = write_table(quarantine.withColumnRenamed("flight_id", "log"), f"{out_dir}/quarantine")
    flights = lines.where(F.col("line_no") == F.lit(1)).select("log", "flight_id")
    deltas = frame_deltas(frames.withColumnRenamed("flight_id", "log"), ["log"], ["line_no"], dedupe=False)
    clean = sanitize_deltas(deltas, max_gap, ["log"], ["line_no"]).join(flights, "log")
    csv, rows = export_csv(clean.select("flight_id", *LOGGER_COLUMNS, "operational_status", "total_kinetic_shock_g"), f"{out_dir}/sanitized_csv")
    logger.info("exported %d sanitized frames of %s to %s", rows, folder, csv)
    return {"csv": csv, "quarantine": bad, "exported_rows": rows}


def sanitize_folder(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The sanitized CSV of :func:`run_sanitize_folder`, read back by name."""
    return read_csv_by_name(spark, run_sanitize_folder(spark, folder, **options)["csv"], FOLDER_SCHEMA)
