-- Late landings per event day, from each event id's earliest delivery.
WITH t AS (
  SELECT event_id, landed_at,
         CASE WHEN regexp_full_match(event_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN TRY_CAST(event_timestamp AS TIMESTAMPTZ)
              WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(event_timestamp || '+00:00' AS TIMESTAMPTZ) END AS ts
  FROM web_events WHERE event_id IS NOT NULL
),
f AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, ts) AS rn
                 FROM t WHERE ts IS NOT NULL) x WHERE rn = 1
)
SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > 3600000000) AS late_1h,
       COUNT(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(ts) > 86400000000) AS late_1d,
       CAST(MAX(epoch_us(landed_at) - epoch_us(ts)) AS DOUBLE) / 3600000000.0 AS max_lateness_hours
FROM f GROUP BY 1
