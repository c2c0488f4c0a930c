-- Products ranked ten or better by revenue in their month, ties kept.
SELECT analysis_month, product_id, total_revenue, units_sold, revenue_rank
FROM ({{product_performance}}) p WHERE revenue_rank <= 10
