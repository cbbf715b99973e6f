-- Triage of each flight with late frames, with and without them
WITH frames AS (
  -- retry copies share flight_id and frame_seq; keep one
  SELECT DISTINCT ON (flight_id, frame_seq) * FROM telemetry_frames
), manifest AS (
  SELECT DISTINCT ON (flight_id) * FROM flight_logs ORDER BY flight_id, uploaded_at DESC
), late AS (
  SELECT f.flight_id, f.frame_seq
  FROM frames f JOIN manifest m USING (flight_id)
    JOIN (SELECT flight_id, min(timestamp) AS t0 FROM frames GROUP BY ALL) t USING (flight_id)
  WHERE (epoch_us(f.received_at) - epoch_us(m.started_at) - (f.timestamp - t.t0)) / 1e6 > 300
), pictures AS (
  SELECT 'final' AS picture, * FROM frames
  UNION ALL
  SELECT 'first', f.* FROM frames f ANTI JOIN late USING (flight_id, frame_seq)
), deltas AS (
  SELECT *, timestamp - LAG(timestamp) OVER (PARTITION BY picture, flight_id ORDER BY timestamp ASC NULLS LAST, frame_seq) AS delta
  FROM pictures
), clean AS (
  SELECT *, round(sqrt(abAccX * abAccX + abAccY * abAccY + abAccZ * abAccZ), 4) AS shock, floor(timestamp / 1000000) AS second
  FROM deltas WHERE (delta IS NULL OR (delta > 0 AND delta < 500000)) AND timestamp IS NOT NULL
), seconds AS (
  SELECT picture, flight_id, first(coalesce(labels, -1) ORDER BY timestamp) <> 0 AS anomalous FROM clean GROUP BY picture, flight_id, second
), kpis AS (
  SELECT picture, flight_id, avg(ErrRP) FILTER (NOT isnan(ErrRP)) AS avg_err, max(shock) FILTER (NOT isnan(shock)) AS max_shock,
    (SELECT count(*) FILTER (anomalous) FROM seconds s WHERE s.picture = c.picture AND s.flight_id = c.flight_id) AS anomalous_seconds
  FROM clean c GROUP BY picture, flight_id
)
SELECT flight_id, n.late_frames, a.avg_err AS first_avg_err, b.avg_err AS final_avg_err, a.max_shock AS first_max_shock, b.max_shock AS final_max_shock,
  coalesce(a.anomalous_seconds, 0) AS first_anomalous_seconds, b.anomalous_seconds AS final_anomalous_seconds,
  coalesce(a.avg_err > 0.05, false) <> coalesce(b.avg_err > 0.05, false) OR coalesce(a.max_shock > 50, false) <> coalesce(b.max_shock > 50, false)
    OR coalesce(a.anomalous_seconds, 0) <> b.anomalous_seconds AS verdict_changed
FROM (SELECT flight_id, count(*) AS late_frames FROM late GROUP BY flight_id) n
  JOIN (FROM kpis WHERE picture = 'final') b USING (flight_id)
  LEFT JOIN (FROM kpis WHERE picture = 'first') a USING (flight_id)
