-- Event volume, sessions and purchases per hour of day and weekend flag.
SELECT event_hour, is_weekend, COUNT(*) AS events, COUNT(DISTINCT session_id) AS sessions,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(SUM(CASE WHEN event_type = 'purchase' THEN CAST(event_value AS DECIMAL(38,9)) END) AS DOUBLE) AS purchase_value
FROM ({{clean_events}}) e GROUP BY event_hour, is_weekend
