"""Inputs shared by the jobs: the tables of a data folder, cleaned once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sortie.config import MAX_GAP_TICKS
from sortie.operators.cleaning import clean_frames, sanitize
from sortie.sources.tables import read_frames, write_table


def raw_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_frames(spark, data_dir)


def sanitized(spark: SparkSession, data_dir: str, max_gap: float = MAX_GAP_TICKS) -> DataFrame:
    """Sanitized frames of every flight in the data folder."""
    return sanitize(read_frames(spark, data_dir), max_gap)


def clean(spark: SparkSession, data_dir: str, max_gap: float = MAX_GAP_TICKS) -> DataFrame:
    """Sanitized, timed, enriched frames: the input of triage and fleet reports."""
    return clean_frames(read_frames(spark, data_dir), max_gap)


def materialize(df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as a table and read it back. Jobs that derive several
    outputs from one costly input compute it once this way; the written
    table also cuts the lineage, so a lost executor does not redo the work."""
    return df.sparkSession.read.parquet(write_table(df, table_dir))
