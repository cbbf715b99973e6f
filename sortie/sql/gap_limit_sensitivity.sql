-- Validated frames per flight under several gap limits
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
, limits AS (SELECT * FROM (VALUES (100000), (250000), (500000), (1000000), (2000000)) t(gap_limit))
SELECT d.flight_id, CAST(l.gap_limit AS BIGINT) AS gap_limit, count(*) AS raw_records,
  count(*) FILTER (WHERE delta IS NULL OR (delta > 0 AND delta < l.gap_limit)) AS validated_records,
  count(*) FILTER (WHERE delta >= l.gap_limit) AS gap_records
FROM deltas d CROSS JOIN limits l GROUP BY 1, 2
