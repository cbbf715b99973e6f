-- Per-flight late frames against the manifest start
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), manifest AS (
  SELECT DISTINCT ON (flight_id) * FROM flight_logs ORDER BY flight_id, uploaded_at DESC
)
, t AS (SELECT flight_id, min(timestamp) AS t0 FROM frames WHERE timestamp IS NOT NULL GROUP BY 1),
x AS (
  SELECT f.flight_id, (epoch_us(f.received_at) - epoch_us(m.started_at) - (f.timestamp - t.t0)) / 1e6 AS late
  FROM frames f JOIN t USING (flight_id) JOIN manifest m USING (flight_id)
  WHERE f.timestamp IS NOT NULL AND m.started_at IS NOT NULL
)
SELECT flight_id, count(*) AS eligible_frames, count(*) FILTER (WHERE late > 300) AS late_frames, max(late) AS max_lateness_s
FROM x GROUP BY flight_id
