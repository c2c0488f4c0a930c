-- Precision, recall and F1 of flagging days_since_last_order >= 60 as churn.
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE COALESCE(days_since_last_order >= 60, false) AND label = 1) AS tp,
         COUNT(*) FILTER (WHERE COALESCE(days_since_last_order >= 60, false) AND label = 0) AS fp,
         COUNT(*) FILTER (WHERE NOT COALESCE(days_since_last_order >= 60, false) AND label = 1) AS fn,
         COUNT(*) FILTER (WHERE NOT COALESCE(days_since_last_order >= 60, false) AND label = 0) AS tn
  FROM ({{labelled_features}}) f
)
SELECT 'days_since_last_order' AS score_column, 60.0::DOUBLE AS threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) ELSE 0.0 END AS precision,
       CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN CAST(2 * tp AS DOUBLE) / CAST(2 * tp + fp + fn AS DOUBLE) ELSE 0.0 END AS f1
FROM c
