-- Monthly product sales with revenue rank in the month (updated_at omitted).
WITH agg AS (
  SELECT product_id, order_month AS analysis_month, CAST(SUM(quantity) AS BIGINT) AS units_sold,
         SUM(rev) AS rev, COUNT(*) AS order_count, COUNT(DISTINCT customer_id) AS unique_buyers,
         SUM(price) AS price_sum, COUNT(price) AS priced
  FROM ({{priced_current_orders}}) c GROUP BY product_id, order_month
)
SELECT product_id, analysis_month, units_sold, CAST(rev AS DOUBLE) AS total_revenue, order_count,
       unique_buyers, CAST(price_sum AS DOUBLE) / CAST(priced AS DOUBLE) AS avg_selling_price,
       CAST(rank() OVER (PARTITION BY analysis_month ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM agg
