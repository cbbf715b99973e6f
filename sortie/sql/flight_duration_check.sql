-- Reported against logged flight duration
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), manifest AS (
  SELECT DISTINCT ON (flight_id) * FROM flight_logs ORDER BY flight_id, uploaded_at DESC
)
, spans AS (
  SELECT flight_id, min(vehicle_id) AS vehicle_id, min(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) AS t_min, max(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) AS t_max FROM frames GROUP BY 1
)
SELECT s.flight_id, m.duration_s, (t_max - t_min) / 1e6 AS logged_s, m.duration_s - (t_max - t_min) / 1e6 AS difference_s
FROM spans s JOIN manifest m USING (flight_id)
WHERE m.duration_s IS NOT NULL AND abs(m.duration_s - (t_max - t_min) / 1e6) > 10
