-- Wall-clock time of every timed frame
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), manifest AS (
  SELECT DISTINCT ON (flight_id) * FROM flight_logs ORDER BY flight_id, uploaded_at DESC
)
, t AS (SELECT flight_id, min(timestamp) AS t0 FROM frames WHERE timestamp IS NOT NULL GROUP BY 1)
SELECT f.flight_id, f.frame_seq, m.started_at + to_microseconds(CAST(floor(f.timestamp - t.t0) AS BIGINT)) AS wall_time
FROM frames f JOIN t USING (flight_id) JOIN manifest m USING (flight_id)
WHERE f.timestamp IS NOT NULL AND m.started_at IS NOT NULL
