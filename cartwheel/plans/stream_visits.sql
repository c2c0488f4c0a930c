-- Runs of a user's records of both streams with less than 30 minutes between neighbours.
WITH records AS (
  SELECT arrival_ts AS seen_at, decode(data) AS txt, FALSE AS in_app FROM stream_records WHERE data IS NOT NULL
  UNION ALL
  SELECT arrival_ts, decode(data), TRUE FROM app_stream_records WHERE data IS NOT NULL
),
parsed AS (
  SELECT seen_at, in_app, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT'
                          THEN json_transform(txt, '{"user_id":"VARCHAR","action":"VARCHAR"}') END AS j
  FROM records
),
marked AS (
  SELECT j.user_id AS user_id, j.action AS action, seen_at, in_app,
         CASE WHEN seen_at < lag(seen_at) OVER (PARTITION BY j.user_id ORDER BY seen_at) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM parsed WHERE j.user_id IS NOT NULL AND j.action IS NOT NULL
),
placed AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY seen_at) AS visit FROM marked
)
SELECT user_id, min(seen_at) AS visit_start, max(seen_at) AS visit_end, count(*) AS records,
       count(*) FILTER (action = 'add_to_cart') AS cart_adds, count(*) FILTER (action = 'checkout') AS checkouts,
       bool_or(in_app) AS in_app
FROM placed GROUP BY user_id, visit
