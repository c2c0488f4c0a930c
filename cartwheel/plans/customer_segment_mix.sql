-- Customers, churn and revenue per country and value segment.
SELECT country, customer_segment, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE is_churned) AS churned,
       COUNT(*) FILTER (WHERE is_churned IS NULL) AS unlabelled,
       CAST(SUM(CAST(total_revenue AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
       CASE WHEN COUNT(*) - COUNT(*) FILTER (WHERE is_churned IS NULL) > 0
            THEN CAST(COUNT(*) FILTER (WHERE is_churned) AS DOUBLE)
                 / CAST(COUNT(*) - COUNT(*) FILTER (WHERE is_churned IS NULL) AS DOUBLE) END AS churn_share
FROM ({{customer_360}}) c GROUP BY country, customer_segment
