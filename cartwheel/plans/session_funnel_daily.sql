-- Daily session funnel from view to purchase.
WITH s AS (
  SELECT event_date, session_id, bool_or(event_type = 'view') AS viewed,
         bool_or(event_type = 'click') AS clicked, bool_or(event_type = 'purchase') AS purchased
  FROM ({{clean_events}}) e WHERE event_date IS NOT NULL AND session_id IS NOT NULL
  GROUP BY event_date, session_id
)
SELECT event_date, COUNT(*) AS sessions, COUNT(*) FILTER (WHERE viewed) AS viewing_sessions,
       COUNT(*) FILTER (WHERE clicked) AS clicking_sessions,
       COUNT(*) FILTER (WHERE purchased) AS purchasing_sessions,
       CASE WHEN COUNT(*) FILTER (WHERE viewed) > 0
            THEN CAST(COUNT(*) FILTER (WHERE viewed AND purchased) AS DOUBLE)
                 / CAST(COUNT(*) FILTER (WHERE viewed) AS DOUBLE) END AS view_to_purchase
FROM s GROUP BY event_date
