-- Rows of each raw table that name a customer whose id has an MD5 starting with 0.
WITH asked AS (
  SELECT DISTINCT upper(trim(customer_id)) AS id FROM crm_exports WHERE starts_with(md5(upper(trim(customer_id))), '0')
),
streams AS (
  SELECT 'stream_records' AS table_name, partition_key, decode(data) AS txt FROM stream_records
  UNION ALL SELECT 'app_stream_records', partition_key, decode(data) FROM app_stream_records
),
named AS (
  SELECT 'crm_exports' AS table_name, customer_id AS one, NULL AS two FROM crm_exports
  UNION ALL SELECT 'web_events', customer_id, NULL FROM web_events
  UNION ALL SELECT 'event_files_early', customer_id, NULL FROM event_files_early
  UNION ALL SELECT 'event_files_late', customer_id, NULL FROM event_files_late
  UNION ALL SELECT 'order_changes', customer_id, NULL FROM order_changes
  UNION ALL SELECT table_name, partition_key,
                   CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN json_extract_string(txt, '$.user_id') END
            FROM streams
),
hits AS (
  SELECT table_name, count(*) AS n,
         count(*) FILTER (upper(trim(one)) IN (FROM asked) OR upper(trim(two)) IN (FROM asked)) AS hit
  FROM named GROUP BY table_name
)
SELECT table_name, n AS rows_before, CASE WHEN table_name = 'order_changes' THEN 0 ELSE hit END AS rows_removed,
       CASE WHEN table_name = 'order_changes' THEN hit ELSE 0 END AS rows_anonymised,
       CASE WHEN table_name = 'order_changes' THEN n ELSE n - hit END AS rows_after
FROM hits
