-- Deliveries, repeats and conflicting ids by day of first delivery.
WITH per_id AS (
  SELECT event_id, COUNT(*) AS deliveries, MIN(landed_at) AS first_landed,
         COUNT(DISTINCT (event_type, customer_id, session_id, event_timestamp, event_value,
                         session_duration_seconds, page_url, user_agent)) > 1 AS conflict
  FROM web_events WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT CAST(timezone('UTC', first_landed) AS DATE) AS landing_date, COUNT(*) AS events,
       CAST(SUM(deliveries) AS BIGINT) AS deliveries,
       CAST(SUM(deliveries) - COUNT(*) AS BIGINT) AS repeated_deliveries,
       COUNT(*) FILTER (WHERE conflict) AS conflicting_events
FROM per_id GROUP BY 1
