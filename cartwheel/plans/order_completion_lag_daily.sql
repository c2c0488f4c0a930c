-- Orders per order day, completed orders and hours from creation to first completed version.
WITH firsts AS (
  SELECT order_id, status, __START_AT,
         first_value(created_at) OVER (PARTITION BY order_id ORDER BY __START_AT) AS first_created
  FROM ({{order_history}}) h
),
per_order AS (
  SELECT order_id, ANY_VALUE(first_created) AS created_at,
         MIN(__START_AT) FILTER (WHERE status = 'completed') AS completed_at
  FROM firsts GROUP BY order_id
),
lag_us AS (SELECT *, epoch_us(completed_at) - epoch_us(created_at) AS us FROM per_order)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS order_date, COUNT(*) AS orders,
       COUNT(completed_at) AS completed_orders,
       CAST(SUM(us) AS DOUBLE) / CAST(COUNT(completed_at) AS DOUBLE) / 3600000000.0 AS avg_hours_to_complete,
       CAST(MAX(us) AS DOUBLE) / 3600000000.0 AS max_hours_to_complete
FROM lag_us GROUP BY 1
