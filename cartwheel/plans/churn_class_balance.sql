-- Rows and share of each churn class among labelled customers.
SELECT label, COUNT(*) AS rows, CAST(COUNT(*) AS DOUBLE) / CAST(SUM(COUNT(*)) OVER () AS DOUBLE) AS share
FROM ({{labelled_features}}) f GROUP BY label
