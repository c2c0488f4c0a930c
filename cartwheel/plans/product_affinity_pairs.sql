-- Pairs of products that a customer ordered in the same month.
WITH items AS (
  SELECT DISTINCT customer_id, product_id, date_trunc('month', timezone('UTC', created_at)) AS month
  FROM ({{current_orders}}) WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets, count(DISTINCT a.customer_id) AS customers
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.month = b.month AND a.product_id < b.product_id
GROUP BY 1, 2
