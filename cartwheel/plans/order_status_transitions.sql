-- Status transitions between consecutive order versions, per month of change.
WITH v AS (
  SELECT order_id, status, __START_AT, __END_AT,
         lag(__END_AT) OVER w AS prev_end, lag(status) OVER w AS prev_status,
         row_number() OVER w AS rn, lead(__START_AT) OVER w AS next_start
  FROM ({{order_history}}) h
  WINDOW w AS (PARTITION BY order_id ORDER BY __START_AT)
),
moves AS (
  SELECT CASE WHEN rn = 1 THEN 'NEW' ELSE prev_status END AS from_status, status AS to_status,
         __START_AT AS moved_at FROM v WHERE rn = 1 OR prev_end = __START_AT
  UNION ALL
  SELECT status, 'DELETED', __END_AT FROM v
  WHERE __END_AT IS NOT NULL AND (next_start IS NULL OR next_start <> __END_AT)
)
SELECT CAST(date_trunc('month', timezone('UTC', moved_at)) AS DATE) AS change_month, from_status, to_status,
       COUNT(*) AS transitions
FROM moves GROUP BY ALL
