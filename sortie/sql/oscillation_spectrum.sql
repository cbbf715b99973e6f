-- Mean power of the body rates per vehicle and frequency, over blocks of 64 ticks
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
  UNPIVOT (SELECT flight_id, timestamp AS ts, abGyrX, abGyrY, abGyrZ FROM clean)
  ON abGyrX, abGyrY, abGyrZ INTO NAME sensor VALUE v
), segments AS (
  SELECT *, LEAD(ts) OVER w AS next_ts, LEAD(v) OVER w AS next_v
  FROM points WHERE NOT isnan(v)
  WINDOW w AS (PARTITION BY flight_id, sensor ORDER BY ts)
), ticks AS (
  -- from each value up to the next one, or the value's own tick alone
  SELECT *, unnest(range(CAST(ceil(ts / 50000) AS BIGINT),
    CASE WHEN next_ts - ts < 500000 THEN CAST(ceil(next_ts / 50000) AS BIGINT) ELSE CAST(floor(ts / 50000) AS BIGINT) + 1 END)) * 50000 AS tick
  FROM segments
), filled AS (
  SELECT flight_id, tick, sensor, CASE WHEN tick = ts THEN v ELSE v + (next_v - v) * (tick - ts) / (next_ts - ts) END AS x
  FROM ticks
), blocks AS (
  SELECT flight_id, CAST(floor(tick / 3200000) AS BIGINT) AS block, sensor, avg(x) AS m
  FROM filled GROUP BY ALL HAVING count(*) = 64
), whole AS (
  SELECT flight_id, block FROM blocks GROUP BY ALL HAVING count(*) = 3
), terms AS (
  SELECT f.flight_id, b.block, sensor, k, x - m AS d, 2 * pi() * k * (tick / 50000 - 64 * b.block) / 64 AS angle
  FROM filled f JOIN blocks b USING (flight_id, sensor) JOIN whole w ON w.flight_id = f.flight_id AND w.block = b.block, range(1, 33) r(k)
  WHERE b.block = CAST(floor(tick / 3200000) AS BIGINT)
), powers AS (
  SELECT flight_id, block, sensor, k, (sum(d * cos(angle)) ** 2 + sum(d * sin(angle)) ** 2) / 64 AS p
  FROM terms GROUP BY ALL
), totals AS (
  SELECT flight_id, block, k, sum(p) AS p FROM powers GROUP BY ALL
), owners AS (
  SELECT flight_id, min(vehicle_id) AS vehicle_id FROM clean GROUP BY flight_id
)
SELECT vehicle_id, k * 0.3125::DOUBLE AS frequency_hz, count(*) AS blocks, avg(p) AS mean_power
FROM totals JOIN owners USING (flight_id) GROUP BY ALL
