-- Daily revenue over current orders; updated_at is the run time and not part of it.
WITH cur AS ({{current_orders}}),
priced AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS order_date,
         CAST(quantity AS DECIMAL(18,0)) *
         CASE WHEN regexp_full_match(trim(unit_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,6)) END AS rev
  FROM cur
)
SELECT order_date,
       CAST(SUM(rev) AS DOUBLE) AS total_revenue,
       COUNT(*) AS total_orders,
       COUNT(DISTINCT customer_id) AS unique_customers,
       CAST(SUM(rev) AS DOUBLE) / CAST(COUNT(rev) AS DOUBLE) AS avg_order_value,
       CAST(SUM(CASE WHEN status = 'completed' THEN rev END) AS DOUBLE) AS completed_revenue,
       CAST(SUM(CASE WHEN status = 'refunded' THEN rev END) AS DOUBLE) AS refunded_revenue,
       COUNT(*) FILTER (WHERE status = 'refunded') AS refund_count,
       CAST(COUNT(*) FILTER (WHERE status = 'refunded') AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS refund_rate
FROM priced
GROUP BY order_date
