-- Checked, passed and failed rows per validation rule, threshold 0.95.
WITH ev AS (SELECT * FROM web_events WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY landed_at, landing_file, event_type NULLS FIRST, customer_id NULLS FIRST,
                 session_id NULLS FIRST, event_timestamp NULLS FIRST, event_value NULLS FIRST,
                 session_duration_seconds NULLS FIRST, page_url NULLS FIRST,
                 user_agent NULLS FIRST, device NULLS FIRST) AS rn
    FROM ev) d WHERE rn = 1
),
cu AS (SELECT * FROM crm_exports
       WHERE customer_id IS NOT NULL AND regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, export_file DESC) AS rn
    FROM cu) l WHERE rn = 1
),
st AS (
  SELECT CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT'
              THEN json_transform(decode(data), '{"user_id":"VARCHAR","action":"VARCHAR"}') END AS j
  FROM stream_records WHERE data IS NOT NULL
),
counts AS (
  SELECT 'raw_events' AS table_name, 'valid_event_id' AS rule_name, 'drop' AS action, COUNT(*) AS checked,
         COUNT(*) FILTER (WHERE event_id IS NOT NULL) AS passed FROM web_events
  UNION ALL SELECT 'raw_events', 'valid_timestamp', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE event_timestamp IS NOT NULL) FROM web_events
  UNION ALL SELECT 'raw_kinesis_stream', 'valid_payload', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE data IS NOT NULL) FROM stream_records
  UNION ALL SELECT 'raw_cdc_orders', 'valid_operation', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')) FROM order_changes
  UNION ALL SELECT 'raw_cdc_orders', 'valid_order_id', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IS NOT NULL) FROM order_changes
  UNION ALL SELECT 'raw_customers', 'valid_customer_id', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE customer_id IS NOT NULL) FROM crm_exports
  UNION ALL SELECT 'raw_customers', 'valid_email_format', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')) FROM crm_exports
  UNION ALL SELECT 'silver_events', 'positive_value', 'warn', COUNT(*),
         COUNT(*) FILTER (WHERE event_value >= 0) FROM dedup
  UNION ALL SELECT 'silver_events', 'valid_event_type', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE event_type IN ('click', 'view', 'purchase', 'search', 'error')) FROM dedup
  UNION ALL SELECT 'silver_customers', 'valid_customer_id', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE customer_id IS NOT NULL) FROM latest
  UNION ALL SELECT 'silver_customers', 'valid_country', 'warn', COUNT(*),
         COUNT(*) FILTER (WHERE country IS NOT NULL) FROM latest
  UNION ALL SELECT 'silver_stream_events', 'valid_payload', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE j.user_id IS NOT NULL AND j.action IS NOT NULL) FROM st
)
SELECT table_name, rule_name, action, checked, passed, checked - passed AS failed,
       CAST(passed AS DOUBLE) / CAST(checked AS DOUBLE) AS pass_rate,
       CAST(passed AS DOUBLE) / CAST(checked AS DOUBLE) < 0.95 AS alert
FROM counts
