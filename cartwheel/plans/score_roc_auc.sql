-- ROC AUC of account_age_days against the churn label, ties counted half.
WITH l AS (SELECT label, CAST(account_age_days AS DOUBLE) AS s FROM ({{labelled_features}}) f
           WHERE account_age_days IS NOT NULL),
per AS (SELECT s, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) FILTER (WHERE label = 0) AS neg
        FROM l GROUP BY s),
cum AS (SELECT *, COALESCE(SUM(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_before
        FROM per)
SELECT 'account_age_days' AS score_column, CAST(SUM(pos) AS BIGINT) AS positives, CAST(SUM(neg) AS BIGINT) AS negatives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN CAST(SUM(pos * (2 * neg_before + neg)) AS DOUBLE) / (2.0 * CAST(SUM(pos) AS DOUBLE) * CAST(SUM(neg) AS DOUBLE)) END AS roc_auc
FROM cum
