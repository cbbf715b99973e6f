-- Raw, repeated, post-gap and validated frames per vehicle
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), deltas AS (
  SELECT vehicle_id,
    timestamp - LAG(timestamp) OVER (PARTITION BY flight_id ORDER BY timestamp ASC NULLS LAST, frame_seq) AS delta
  FROM frames
)
SELECT vehicle_id, count(*) AS raw_records,
  count(*) FILTER (delta = 0) AS duplicate_records,
  count(*) FILTER (delta >= 500000) AS gap_records,
  count(*) FILTER (delta IS NULL OR (delta > 0 AND delta < 500000)) AS validated_records
FROM deltas GROUP BY vehicle_id
