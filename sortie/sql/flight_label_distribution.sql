-- Per-flight fault-code mix
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
)
SELECT flight_id, labels, count(*) AS record_count,
  round(count(*) * 100e0 / sum(count(*)) OVER (PARTITION BY flight_id), 2) AS percentage
FROM frames GROUP BY flight_id, labels
