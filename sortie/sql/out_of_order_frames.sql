-- Frames written after a frame with a later timestamp
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
)
, scanned AS (
  SELECT flight_id, frame_seq, timestamp,
    max(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) OVER (PARTITION BY flight_id ORDER BY frame_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timestamp
  FROM frames
)
SELECT * FROM scanned WHERE timestamp IS NOT NULL AND timestamp < prior_max_timestamp
