-- Storage tier per raw and clean date partition, by age at 2025-01-01.
WITH parts AS (
  SELECT 'raw' AS zone, 'order_changes' AS table_name, CAST(timezone('UTC', landed_at) AS DATE) AS partition_date, COUNT(*) AS rows
  FROM order_changes GROUP BY 3
  UNION ALL
  SELECT 'raw', 'web_events', CAST(timezone('UTC', landed_at) AS DATE), COUNT(*) FROM web_events GROUP BY 3
  UNION ALL
  SELECT 'raw', 'crm_exports', CAST(timezone('UTC', exported_at) AS DATE), COUNT(*) FROM crm_exports GROUP BY 3
  UNION ALL
  SELECT 'raw', 'stream_records', CAST(timezone('UTC', arrival_ts) AS DATE), COUNT(*) FROM stream_records GROUP BY 3
  UNION ALL
  SELECT 'clean', 'clean_events', event_date, COUNT(*) FROM ({{clean_events}}) e
  WHERE event_date IS NOT NULL GROUP BY 3
),
aged AS (SELECT *, CAST(DATE '2025-01-01' - partition_date AS INTEGER) AS age_days FROM parts)
SELECT zone, table_name, partition_date, rows, age_days,
       CASE WHEN zone = 'raw' THEN
              CASE WHEN age_days >= 90 THEN 'GLACIER_IR' WHEN age_days >= 30 THEN 'INTELLIGENT_TIERING' ELSE 'STANDARD' END
            ELSE CASE WHEN age_days >= 60 THEN 'INTELLIGENT_TIERING' ELSE 'STANDARD' END END AS tier
FROM aged
