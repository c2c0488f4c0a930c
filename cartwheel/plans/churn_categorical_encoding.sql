-- Codes of the two categorical churn features, NULL as Unknown, in code-point order.
SELECT 'customer_country' AS feature, country_filled AS value, ANY_VALUE(customer_country_enc) AS code, COUNT(*) AS rows
FROM ({{labelled_features}}) f GROUP BY country_filled
UNION ALL
SELECT 'customer_segment', segment_filled, ANY_VALUE(customer_segment_enc), COUNT(*)
FROM ({{labelled_features}}) f GROUP BY segment_filled
