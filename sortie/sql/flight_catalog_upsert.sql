-- Latest manifest version of each flight
WITH manifest AS (
  SELECT DISTINCT ON (flight_id) * FROM flight_logs ORDER BY flight_id, uploaded_at DESC
)
SELECT flight_id, vehicle_id, log_name, format, started_at, duration_s, firmware, site, remarks, uploaded_at FROM manifest
