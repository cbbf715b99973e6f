"""Streaming merge of manifest uploads into the flight catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.schema import MANIFEST_COLUMNS, MANIFEST_SCHEMA
from sortie.streaming.core import Changelog, run, state_root, table_stream


def stream_catalog_merge(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Merge manifest uploads into the catalog as they arrive: one row per
    flight, its upload with the greatest ``uploaded_at``. The state store
    keeps each flight's newest upload, so an older upload arriving late
    never replaces a newer one; each batch upserts the flights it changed."""
    root = state_root(spark, data_dir, state_dir)
    uploads = table_stream(spark, data_dir, "flight_logs", MANIFEST_SCHEMA, max_files)
    # Structs compare field by field, so the greatest struct led by
    # uploaded_at is the newest upload (uploads sharing it are identical).
    rest = [c for c in MANIFEST_COLUMNS if c not in ("flight_id", "uploaded_at")]
    newest = uploads.groupBy("flight_id").agg(F.max(F.struct("uploaded_at", *rest)).alias("_v"))
    log = Changelog(f"{root}/flight_catalog", MANIFEST_SCHEMA, ["flight_id"])

    def flatten(batch: DataFrame) -> DataFrame:
        return batch.select("flight_id", *[F.col(f"_v.{c}").alias(c) for c in MANIFEST_COLUMNS if c != "flight_id"])

    run(newest.writeStream.outputMode("update").foreachBatch(log.sink(flatten)), f"{root}/checkpoints/flight_catalog")
    return log.current(spark)
