-- Kaplan-Meier estimate per vehicle model of the time to the first critical oscillation
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), deltas AS (
  SELECT *, timestamp - LAG(timestamp) OVER (PARTITION BY flight_id ORDER BY timestamp ASC NULLS LAST, frame_seq) AS delta
  FROM frames
), clean AS (
  SELECT * FROM deltas
  WHERE (delta IS NULL OR (delta > 0 AND delta < 500000)) AND timestamp IS NOT NULL AND NOT isnan(timestamp)
), flights AS (
  SELECT flight_id, min(vehicle_id) AS vehicle_id, min(timestamp) FILTER (labels = 2) AS failed,
    CAST(floor((coalesce(min(timestamp) FILTER (labels = 2), max(timestamp)) - min(timestamp)) / 1000000) AS BIGINT) AS second
  FROM clean GROUP BY flight_id
), named AS (
  SELECT f.*, v.model FROM flights f LEFT JOIN vehicles v USING (vehicle_id)
), failures AS (
  SELECT model, second, count(*) AS failures FROM named WHERE failed IS NOT NULL GROUP BY ALL
), risks AS (
  SELECT f.*, (SELECT count(*) FROM named n WHERE n.model IS NOT DISTINCT FROM f.model AND n.second >= f.second) AS at_risk
  FROM failures f
)
SELECT model, second, at_risk, failures,
  product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY second) AS survival
FROM risks
