-- Monthly revenue and buyers per clean-customer country.
SELECT cu.country, c.order_month, CAST(SUM(c.rev) AS DOUBLE) AS total_revenue, COUNT(*) AS orders,
       COUNT(DISTINCT c.customer_id) AS buyers
FROM ({{priced_current_orders}}) c LEFT JOIN ({{clean_customers}}) cu ON c.customer_id = cu.customer_id
GROUP BY cu.country, c.order_month
