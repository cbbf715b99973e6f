-- Flights outside the vehicle's service dates
SELECT m.flight_id, m.vehicle_id, CAST(m.started_at AS DATE) AS day,
  CASE WHEN CAST(m.started_at AS DATE) > v.retired_on THEN 'after_retirement' ELSE 'before_commissioning' END AS issue
FROM (SELECT DISTINCT ON (flight_id) * FROM flight_logs ORDER BY flight_id, uploaded_at DESC) m JOIN vehicles v USING (vehicle_id)
WHERE CAST(m.started_at AS DATE) > v.retired_on OR CAST(m.started_at AS DATE) < v.commissioned_on
