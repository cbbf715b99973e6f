-- Per-flight lineage from raw to validated frames
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), deltas AS (
  SELECT *,
    LAG(timestamp) OVER w AS prev_ts,
    timestamp - LAG(timestamp) OVER w AS delta
  FROM frames
  WINDOW w AS (PARTITION BY flight_id ORDER BY timestamp ASC NULLS LAST, frame_seq)
)
SELECT flight_id, count(*) AS raw_records,
  count(*) FILTER (WHERE delta = 0) AS duplicate_records,
  count(*) FILTER (WHERE delta >= 500000) AS gap_records,
  count(*) FILTER (WHERE delta = 0 OR delta >= 500000) AS removed_records,
  count(*) - count(*) FILTER (WHERE delta = 0 OR delta >= 500000) AS validated_records,
  count(*) FILTER (WHERE (delta IS NULL OR (delta > 0 AND delta < 500000)) AND (labels IS NULL OR labels <> 0)) AS anomalous_ticks
FROM deltas GROUP BY flight_id
