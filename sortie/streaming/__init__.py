"""Structured Streaming jobs over frames, manifests and CSV logs as they
arrive. Each job keeps a checkpoint, so a restart neither loses nor repeats
rows, and its final table equals the batch job over the same data."""

# Streaming jobs whose final table equals a batch job's result over the
# whole table, by name.
BATCH_EQUIVALENTS = {
    "stream_catalog_merge": "flight_catalog_upsert",
    "stream_csv_log_ingest": "csv_log_ingest",
}
