-- Days between consecutive distinct order days of each customer, per value segment.
WITH d AS (SELECT DISTINCT customer_id, order_date FROM ({{priced_current_orders}}) c WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM d),
pc AS (SELECT customer_id, COUNT(gap) AS n, SUM(gap) AS s, MAX(gap) AS m FROM g GROUP BY customer_id),
j AS (SELECT pc.*, c.customer_segment FROM pc LEFT JOIN ({{customer_360}}) c ON pc.customer_id = c.customer_id)
SELECT customer_segment, COUNT(*) FILTER (WHERE n > 0) AS repeat_customers, CAST(SUM(n) AS BIGINT) AS gaps,
       CASE WHEN SUM(n) > 0 THEN CAST(SUM(s) AS DOUBLE) / CAST(SUM(n) AS DOUBLE) END AS avg_gap_days,
       CAST(MAX(m) AS INTEGER) AS max_gap_days
FROM j GROUP BY customer_segment
