-- Customer profile as of 2025-01-01 (updated_at omitted).
WITH cust AS ({{clean_customers}}),
o AS (
  SELECT customer_id, COUNT(*) AS total_orders, SUM(rev) AS rev, COUNT(rev) AS priced,
         MAX(created_at) AS last_order_date, MIN(created_at) AS first_order_date,
         COUNT(*) FILTER (WHERE status = 'completed') AS completed_orders
  FROM ({{priced_current_orders}}) c WHERE customer_id IS NOT NULL GROUP BY customer_id
),
e AS (
  SELECT customer_id, COUNT(event_id) AS total_events, COUNT(DISTINCT session_id) AS total_sessions,
         CAST(SUM(CASE WHEN event_type = 'purchase' THEN 1 END) AS BIGINT) AS purchase_events,
         MAX(event_timestamp) AS last_active_date
  FROM ({{clean_events}}) ev WHERE customer_id IS NOT NULL GROUP BY customer_id
),
j AS (
  SELECT c.customer_id, c.country, c.signup_date, c.age, c.lifetime_value, c.email_masked,
         c.phone_masked, o.total_orders, CAST(o.rev AS DOUBLE) AS total_revenue,
         CAST(o.rev AS DOUBLE) / CAST(o.priced AS DOUBLE) AS avg_order_value,
         o.last_order_date, o.first_order_date, o.completed_orders,
         e.total_events, e.total_sessions, e.purchase_events, e.last_active_date,
         CAST(DATE '2025-01-01' - CAST(timezone('UTC', o.last_order_date) AS DATE) AS INTEGER) AS days_since_last_order
  FROM cust c LEFT JOIN o ON c.customer_id = o.customer_id LEFT JOIN e ON c.customer_id = e.customer_id
)
SELECT customer_id, country, signup_date, age, lifetime_value, email_masked, phone_masked,
       total_orders, total_revenue, avg_order_value, last_order_date, first_order_date,
       completed_orders, total_events, total_sessions, purchase_events, last_active_date,
       CASE WHEN total_revenue >= 10000 THEN 'VIP' WHEN total_revenue >= 1000 THEN 'High Value'
            WHEN total_revenue >= 100 THEN 'Regular' ELSE 'Occasional' END AS customer_segment,
       days_since_last_order, days_since_last_order > 90 AS is_churned
FROM j
