-- Logging gaps of at least half a second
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
SELECT flight_id, prev_ts AS gap_start_ts, timestamp AS gap_end_ts, delta AS gap_ticks, delta / 1e6 AS gap_seconds
FROM deltas WHERE delta >= 500000
