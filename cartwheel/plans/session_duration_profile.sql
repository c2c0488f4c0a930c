-- Session durations per day and device class, with the share of values that cannot be read.
WITH timed AS (
  SELECT event_id, session_id, session_duration_seconds AS txt,
         coalesce(nullif(lower(trim(device, ' ')), ''), 'unknown') AS device,
         CASE WHEN regexp_full_match(event_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(event_timestamp AS TIMESTAMPTZ)
              WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(event_timestamp || '+00:00' AS TIMESTAMPTZ) END AS happened_at
  FROM web_events
  WHERE event_id IS NOT NULL AND session_id IS NOT NULL AND session_duration_seconds IS NOT NULL
),
readings AS (
  SELECT DISTINCT event_id, session_id, device, txt, CAST(timezone('UTC', happened_at) AS DATE) AS event_date,
         TRY_CAST(trunc(TRY_CAST(txt AS DECIMAL(38,9))) AS INTEGER) AS seconds
  FROM timed WHERE happened_at IS NOT NULL
),
sessions AS (
  SELECT event_date, device, session_id, count(*) AS readings,
         count(*) FILTER (WHERE seconds IS NULL) AS unparseable, max(seconds) AS seconds
  FROM readings GROUP BY ALL
)
SELECT event_date, device, CAST(sum(readings) AS BIGINT) AS readings,
       CAST(sum(unparseable) AS BIGINT) AS unparseable,
       CAST(sum(unparseable) AS DOUBLE) / CAST(sum(readings) AS DOUBLE) AS unparseable_share,
       count(seconds) AS sessions,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.95) AS p95_seconds
FROM sessions GROUP BY event_date, device
