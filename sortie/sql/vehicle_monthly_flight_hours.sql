-- Flights and logged hours per vehicle and month
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), manifest AS (
  SELECT DISTINCT ON (flight_id) * FROM flight_logs ORDER BY flight_id, uploaded_at DESC
)
, spans AS (
  SELECT flight_id, min(vehicle_id) AS vehicle_id, min(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) AS t_min, max(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) AS t_max FROM frames GROUP BY 1
)
SELECT s.vehicle_id, CAST(date_trunc('month', m.started_at) AS DATE) AS month, count(*) AS flights, sum((t_max - t_min) / 3.6e9) AS flight_hours
FROM spans s JOIN manifest m USING (flight_id) WHERE m.started_at IS NOT NULL GROUP BY 1, 2
