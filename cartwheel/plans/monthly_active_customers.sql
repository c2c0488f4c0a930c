-- Customers active on the site, ordering, and both, per month.
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', event_timestamp)) AS DATE) AS month
           FROM ({{clean_events}}) e WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
o AS (SELECT DISTINCT customer_id, order_month AS month FROM ({{priced_current_orders}}) c
      WHERE customer_id IS NOT NULL),
j AS (SELECT COALESCE(a.month, o.month) AS month, a.customer_id IS NOT NULL AS active,
             o.customer_id IS NOT NULL AS ordering
      FROM a FULL OUTER JOIN o ON a.customer_id = o.customer_id AND a.month = o.month)
SELECT month, COUNT(*) FILTER (WHERE active) AS active_customers,
       COUNT(*) FILTER (WHERE ordering) AS ordering_customers,
       COUNT(*) FILTER (WHERE active AND ordering) AS both_customers
FROM j GROUP BY month
