-- Sampling of all raw frames in one row; steps are taken within flights
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), deltas AS (
  SELECT timestamp - LAG(timestamp) OVER (PARTITION BY flight_id ORDER BY timestamp ASC NULLS LAST, frame_seq) AS delta
  FROM frames
)
SELECT count(*) AS total_sampled_records, min(delta) AS min_time_gap_ms, max(delta) AS max_time_gap_ms,
  round(avg(delta), 2) AS avg_sensor_period_ms
FROM deltas
