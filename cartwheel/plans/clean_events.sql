-- Clean events: first delivery per event id, typed, known types only (ingest_date omitted).
WITH raw AS (
  SELECT * FROM web_events WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
),
first_delivery AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY landed_at, landing_file, event_type NULLS FIRST, customer_id NULLS FIRST,
                 session_id NULLS FIRST, event_timestamp NULLS FIRST, event_value NULLS FIRST,
                 session_duration_seconds NULLS FIRST, page_url NULLS FIRST,
                 user_agent NULLS FIRST, device NULLS FIRST) AS rn
    FROM raw) d
  WHERE rn = 1
),
typed AS (
  SELECT event_id, event_type, customer_id, session_id,
         CASE WHEN regexp_full_match(event_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(event_timestamp AS TIMESTAMPTZ)
              WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(event_timestamp || '+00:00' AS TIMESTAMPTZ) END AS event_timestamp,
         CAST(event_value AS DOUBLE) AS event_value,
         TRY_CAST(trunc(TRY_CAST(session_duration_seconds AS DECIMAL(38,9))) AS INTEGER) AS session_duration_seconds,
         page_url, user_agent, device
  FROM first_delivery
)
SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS event_date,
       CAST(hour(timezone('UTC', event_timestamp)) AS INTEGER) AS event_hour,
       isodow(timezone('UTC', event_timestamp)) IN (6, 7) AS is_weekend
FROM typed
WHERE event_type IN ('click', 'view', 'purchase', 'search', 'error')
