-- Churn by MD5-assigned variant with the pooled two-proportion z statistic.
WITH v AS (
  SELECT CASE WHEN substr(md5(customer_id), 1, 1) IN ('0','1','2','3','4','5','6','7') THEN 'A' ELSE 'B' END AS variant,
         label FROM ({{labelled_features}}) f
),
per AS (SELECT variant, COUNT(*) AS customers, CAST(SUM(label) AS BIGINT) AS churned,
               CAST(SUM(label) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS churn_rate FROM v GROUP BY variant),
tot AS (SELECT SUM(customers) FILTER (WHERE variant = 'A') AS na, SUM(customers) FILTER (WHERE variant = 'B') AS nb,
               MAX(churn_rate) FILTER (WHERE variant = 'A') AS ra, MAX(churn_rate) FILTER (WHERE variant = 'B') AS rb,
               CAST(SUM(churned) AS DOUBLE) / CAST(SUM(customers) AS DOUBLE) AS p FROM per)
SELECT variant, customers, churned, churn_rate,
       CASE WHEN na IS NOT NULL AND nb IS NOT NULL AND p > 0 AND p < 1
            THEN (rb - ra) / sqrt(p * (1 - p) * (1.0 / CAST(na AS DOUBLE) + 1.0 / CAST(nb AS DOUBLE))) END AS z
FROM per, tot
