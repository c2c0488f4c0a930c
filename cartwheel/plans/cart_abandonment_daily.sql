-- App visits that put something in the cart, and those without an order of their user that day.
WITH raw AS (
  SELECT arrival_ts, decode(data) AS txt FROM app_stream_records WHERE data IS NOT NULL
),
parsed AS (
  SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS event_date,
         CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT'
              THEN json_transform(txt, '{"user_id":"VARCHAR","action":"VARCHAR","properties":"MAP(VARCHAR, VARCHAR)"}')
         END AS j
  FROM raw
),
carts AS (
  SELECT DISTINCT event_date, j.user_id AS user_id, j.properties['session_id'] AS session_id,
         coalesce(nullif(lower(trim(j.properties['device'], ' ')), ''), 'unknown') AS device
  FROM parsed
  WHERE j.user_id IS NOT NULL AND j.action = 'add_to_cart' AND j.properties['session_id'] IS NOT NULL
),
buyers AS (
  SELECT DISTINCT customer_id, CAST(timezone('UTC', created_at) AS DATE) AS order_day
  FROM order_changes
  WHERE operation IN ('INSERT', 'UPDATE') AND order_id IS NOT NULL
    AND customer_id IS NOT NULL AND created_at IS NOT NULL
),
visits AS (
  SELECT event_date, session_id, bool_or(b.customer_id IS NOT NULL) AS ordered
  FROM carts LEFT JOIN buyers b ON b.customer_id = user_id AND b.order_day = event_date
  GROUP BY event_date, session_id
)
SELECT c.event_date, c.device, count(*) AS cart_sessions,
       count(*) FILTER (WHERE NOT v.ordered) AS abandoned_sessions,
       CAST(count(*) FILTER (WHERE NOT v.ordered) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS abandonment_rate
FROM (SELECT DISTINCT event_date, device, session_id FROM carts) c
JOIN visits v ON v.event_date = c.event_date AND v.session_id = c.session_id
GROUP BY c.event_date, c.device
