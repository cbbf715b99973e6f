"""Streaming parse of CSV flight logs as their lines are uploaded.

Lines land in a raw line table partitioned by flight bucket. A line can
arrive before its flight's header, and a header decides how every line of
the flight binds, so each micro-batch re-parses the flights it touched from
all their landed lines and replaces their parsed frames and quarantine rows.
The final tables equal the batch parse of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sortie.schema import LOG_LINES_SCHEMA, LOGGER_COLUMNS
from sortie.sources.csv_logs import parse_log_lines
from sortie.streaming.core import (
    BUCKET,
    Changelog,
    flight_bucket,
    landed_stream,
    run,
    state_root,
    table_stream,
)

LANDED_LINES_SCHEMA = T.StructType([*LOG_LINES_SCHEMA.fields, T.StructField(BUCKET, T.IntegerType())])
PARSED_SCHEMA = T.StructType(
    [T.StructField("flight_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.LongType() if c == "labels" else T.DoubleType()) for c in LOGGER_COLUMNS]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("flight_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
    ]
)


def land_log_lines(spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None) -> str:
    """Land every uploaded line in the raw line table; returns its path."""
    root = state_root(spark, data_dir, state_dir)
    lines = table_stream(spark, data_dir, "log_lines", LOG_LINES_SCHEMA, max_files).withColumn(BUCKET, flight_bucket())
    writer = lines.writeStream.format("parquet").option("path", f"{root}/raw_log_lines").partitionBy(BUCKET)
    run(writer.outputMode("append"), f"{root}/checkpoints/raw_log_lines")
    return f"{root}/raw_log_lines"


def run_stream_csv_log_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> dict[str, DataFrame]:
    """Parse uploaded lines as they arrive. Returns the current parsed
    frames and quarantine (rejected flights and invalid lines, with reasons)."""
    raw = land_log_lines(spark, data_dir, state_dir, max_files)
    root = state_root(spark, data_dir, state_dir)
    parsed_log = Changelog(f"{root}/parsed_frames", PARSED_SCHEMA, ["flight_id"], tombstones=True)
    quarantine_log = Changelog(f"{root}/quarantine", QUARANTINE_SCHEMA, ["flight_id"], tombstones=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("flight_id", BUCKET).distinct().persist()
        # At most FLIGHT_BUCKETS values, used to prune the line table.
        buckets = [r[0] for r in touched.select(BUCKET).distinct().collect()]
        lines = (
            spark.read.schema(LANDED_LINES_SCHEMA)
            .parquet(raw)
            .where(F.col(BUCKET).isin(buckets))
            .join(touched.select("flight_id"), "flight_id", "left_semi")
            .dropDuplicates(["flight_id", "line_no"])
            .drop(BUCKET)
        )
        frames, quarantine = parse_log_lines(lines)
        parsed_log.write(batch_id, frames, touched)
        quarantine_log.write(batch_id, quarantine, touched)
        touched.unpersist()

    stream = landed_stream(spark, raw, LANDED_LINES_SCHEMA).select("flight_id", BUCKET)
    run(stream.writeStream.foreachBatch(write_batch), f"{root}/checkpoints/parsed_frames")
    return {"frames": parsed_log.current(spark), "quarantine": quarantine_log.current(spark)}


def stream_csv_log_ingest(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """The parsed frame table after every uploaded line has been processed."""
    return run_stream_csv_log_ingest(spark, data_dir, state_dir, max_files)["frames"]
