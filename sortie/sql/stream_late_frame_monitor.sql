-- Per flight: timed frames, frames over 300 s later than the flight's most
-- punctual frame (arrival minus tick), and the worst lateness in seconds
WITH f AS (
  SELECT flight_id, epoch_us(received_at) - timestamp AS off
  FROM (SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames)
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp)
), b AS (
  SELECT flight_id, min(off) AS base FROM f GROUP BY flight_id
)
SELECT flight_id,
  count(*) AS frames,
  count(*) FILTER (WHERE (off - base) / 1e6 > 300) AS late_frames,
  max((off - base) / 1e6) AS max_lateness_s
FROM f JOIN b USING (flight_id)
GROUP BY flight_id
