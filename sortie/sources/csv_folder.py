"""Reads a folder of raw CSV flight logs as numbered lines.

Large files are read in parts by many tasks. A line's number follows from its
place in its part and the lines in earlier parts of the file, so no task needs a
whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.sources.tables import write_table

# The flight id is the last number in a log's path before the end of its name.
FLIGHT_PATTERN = r"(\d+)[^/\d]*$"


def read_log_folder(spark: SparkSession, folder: str, table_dir: str, flight_pattern: str = FLIGHT_PATTERN) -> DataFrame:
    """Lines of all files under ``folder``: ``log`` (the file's path),
    ``flight_id`` (the first group of ``flight_pattern`` in the path, NULL if it
    does not match), ``line_no`` from 1 and ``line`` without its newline. Carriage
    returns stay. The lines are stored under ``table_dir`` first, so that their
    order is fixed once."""
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    read = files.select(
        F.col("_metadata.file_path").alias("log"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"),  # consecutive within a part
        F.col("value").alias("line"),
    )
    lines = spark.read.parquet(write_table(read, table_dir))
    parts = lines.groupBy("log", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("log").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("log", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    flight = F.nullif(F.regexp_extract("log", flight_pattern, 1), F.lit("")).try_cast("long")
    return lines.join(parts, ["log", "part"]).select("log", flight.alias("flight_id"), (F.col("row") + F.col("shift")).alias("line_no"), "line")
