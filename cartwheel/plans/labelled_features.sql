-- Labelled churn features with the 0/1 label and both categorical codes.
WITH f AS (
  SELECT *, CAST(is_churned AS INTEGER) AS label,
         COALESCE(customer_country, 'Unknown') AS country_filled,
         COALESCE(customer_segment, 'Unknown') AS segment_filled
  FROM ({{customer_features}}) x WHERE is_churned IS NOT NULL
)
SELECT *, CAST(dense_rank() OVER (ORDER BY country_filled) - 1 AS INTEGER) AS customer_country_enc,
       CAST(dense_rank() OVER (ORDER BY segment_filled) - 1 AS INTEGER) AS customer_segment_enc
FROM f
