-- Exact median (mean of the two middle values) and NULL count of each model input.
WITH l AS ({{labelled_features}}),
long AS (
SELECT 'total_orders' AS feature, CAST(total_orders AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'total_revenue' AS feature, CAST(total_revenue AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'avg_order_value' AS feature, CAST(avg_order_value AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'completed_orders' AS feature, CAST(completed_orders AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'total_events' AS feature, CAST(total_events AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'total_sessions' AS feature, CAST(total_sessions AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'purchase_events' AS feature, CAST(purchase_events AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'days_since_last_order' AS feature, CAST(days_since_last_order AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'customer_age' AS feature, CAST(customer_age AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'account_age_days' AS feature, CAST(account_age_days AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'purchase_conversion_rate' AS feature, CAST(purchase_conversion_rate AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'customer_country_enc' AS feature, CAST(customer_country_enc AS DOUBLE) AS v FROM l
UNION ALL
SELECT 'customer_segment_enc' AS feature, CAST(customer_segment_enc AS DOUBLE) AS v FROM l
),
ranked AS (
  SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn,
         COUNT(*) OVER (PARTITION BY feature) AS n
  FROM long WHERE v IS NOT NULL
),
mid AS (
  SELECT feature,
         MAX(CASE WHEN rn = (n + 1) // 2 THEN v END) AS v1,
         MAX(CASE WHEN rn = n // 2 + 1 THEN v END) AS v2
  FROM ranked GROUP BY feature
),
nulls AS (SELECT feature, COUNT(*) FILTER (WHERE v IS NULL) AS nulls_filled FROM long GROUP BY feature)
SELECT nulls.feature, (mid.v1 + mid.v2) / 2.0 AS median, nulls.nulls_filled
FROM nulls LEFT JOIN mid ON nulls.feature = mid.feature
