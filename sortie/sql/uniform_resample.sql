-- Every flight on an even grid of 50,000 ticks, each sensor interpolated by itself
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), deltas AS (
  SELECT *, timestamp - LAG(timestamp) OVER (PARTITION BY flight_id ORDER BY timestamp ASC NULLS LAST, frame_seq) AS delta
  FROM frames
), clean AS (
  SELECT * FROM deltas
  WHERE (delta IS NULL OR (delta > 0 AND delta < 500000)) AND timestamp IS NOT NULL AND NOT isnan(timestamp)
), points AS (
  -- one row per sensor value
  UNPIVOT (SELECT flight_id, timestamp AS ts, DesRoll, Roll, DesPitch, Pitch, DesYaw, Yaw, ErrRP, ErrYaw, abAccX, abAccY, abAccZ, abGyrX, abGyrY, abGyrZ FROM clean)
  ON DesRoll, Roll, DesPitch, Pitch, DesYaw, Yaw, ErrRP, ErrYaw, abAccX, abAccY, abAccZ, abGyrX, abGyrY, abGyrZ INTO NAME sensor VALUE v
), segments AS (
  SELECT *, LEAD(ts) OVER w AS next_ts, LEAD(v) OVER w AS next_v
  FROM points WHERE NOT isnan(v)
  WINDOW w AS (PARTITION BY flight_id, sensor ORDER BY ts)
), ticks AS (
  -- from each value up to the next one, or the value's own tick alone
  SELECT *, unnest(range(CAST(ceil(ts / 50000) AS BIGINT),
    CASE WHEN next_ts - ts < 500000 THEN CAST(ceil(next_ts / 50000) AS BIGINT) ELSE CAST(floor(ts / 50000) AS BIGINT) + 1 END)) * 50000 AS tick
  FROM segments
), turns AS (
  SELECT *, CASE WHEN sensor NOT IN ('DesYaw', 'Yaw') THEN next_v - v
    WHEN (next_v - v) - 360 * floor((next_v - v) / 360) <= 180 THEN (next_v - v) - 360 * floor((next_v - v) / 360)
    ELSE (next_v - v) - 360 * floor((next_v - v) / 360) - 360 END AS step
  FROM ticks
), filled AS (
  SELECT flight_id, tick, sensor, CASE WHEN tick = ts THEN v ELSE v + step * (tick - ts) / (next_ts - ts) END AS x
  FROM turns
), even AS (
  SELECT flight_id, tick, max(x) FILTER (sensor = 'DesRoll') AS DesRoll,
    max(x) FILTER (sensor = 'Roll') AS Roll,
    max(x) FILTER (sensor = 'DesPitch') AS DesPitch,
    max(x) FILTER (sensor = 'Pitch') AS Pitch,
    max(x - 360 * floor(x / 360)) FILTER (sensor = 'DesYaw') AS DesYaw,
    max(x - 360 * floor(x / 360)) FILTER (sensor = 'Yaw') AS Yaw,
    max(x) FILTER (sensor = 'ErrRP') AS ErrRP,
    max(x) FILTER (sensor = 'ErrYaw') AS ErrYaw,
    max(x) FILTER (sensor = 'abAccX') AS abAccX,
    max(x) FILTER (sensor = 'abAccY') AS abAccY,
    max(x) FILTER (sensor = 'abAccZ') AS abAccZ,
    max(x) FILTER (sensor = 'abGyrX') AS abGyrX,
    max(x) FILTER (sensor = 'abGyrY') AS abGyrY,
    max(x) FILTER (sensor = 'abGyrZ') AS abGyrZ
  FROM filled GROUP BY flight_id, tick
)
SELECT e.*, c.labels
FROM even e ASOF JOIN clean c ON e.flight_id = c.flight_id AND e.tick >= c.timestamp
