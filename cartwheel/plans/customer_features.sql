-- Churn features as of 2025-01-01 (feature_timestamp omitted).
SELECT customer_id, total_orders, total_revenue, avg_order_value, completed_orders, total_events,
       total_sessions, purchase_events, days_since_last_order, is_churned,
       age AS customer_age, country AS customer_country, customer_segment,
       CAST(DATE '2025-01-01' - signup_date AS INTEGER) AS account_age_days,
       CASE WHEN total_sessions > 0 THEN CAST(purchase_events AS DOUBLE) / CAST(total_sessions AS DOUBLE)
            ELSE 0.0 END AS purchase_conversion_rate
FROM ({{customer_360}}) c
