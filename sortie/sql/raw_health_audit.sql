-- Per-flight sampling statistics of raw frames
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
SELECT flight_id, count(*) AS total_sampled_records,
  min(delta) AS min_time_gap_ms, max(delta) AS max_time_gap_ms, round(avg(delta), 2) AS avg_sensor_period_ms
FROM deltas GROUP BY flight_id
