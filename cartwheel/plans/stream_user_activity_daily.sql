-- Stream actions per user and day with the lower median latency.
WITH s AS ({{parse_stream_events}}),
ranked AS (
  SELECT user_id, event_date, latency_ms,
         row_number() OVER (PARTITION BY user_id, event_date ORDER BY latency_ms) AS rn,
         COUNT(*) OVER (PARTITION BY user_id, event_date) AS n
  FROM s WHERE latency_ms IS NOT NULL
),
med AS (SELECT user_id, event_date, latency_ms AS median_latency_ms FROM ranked WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT s.user_id, s.event_date, COUNT(*) AS records, COUNT(DISTINCT action) AS distinct_actions,
       COUNT(*) FILTER (WHERE action = 'checkout') AS checkouts,
       MIN(kinesis_timestamp) AS first_arrival, MAX(kinesis_timestamp) AS last_arrival,
       ANY_VALUE(m.median_latency_ms) AS median_latency_ms
FROM s LEFT JOIN med m ON s.user_id = m.user_id AND s.event_date = m.event_date
GROUP BY s.user_id, s.event_date
