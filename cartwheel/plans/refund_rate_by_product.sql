-- Refunds per product over current orders.
SELECT product_id, COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'refunded') AS refunds,
       CAST(COUNT(*) FILTER (WHERE status = 'refunded') AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS refund_rate,
       CAST(SUM(CASE WHEN status = 'refunded' THEN rev END) AS DOUBLE) AS refunded_revenue,
       COUNT(*) FILTER (WHERE status = 'completed') AS completed
FROM ({{priced_current_orders}}) c GROUP BY product_id
