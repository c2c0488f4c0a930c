-- Orders, buyers and revenue per month and the channel that last brought the customer.
WITH orders AS (SELECT * FROM ({{current_orders}}) o),
touches AS (
  SELECT user_id, kinesis_timestamp, sequence_number, properties['ref'] AS ref
  FROM ({{parse_stream_events}}) s WHERE properties['ref'] IS NOT NULL
),
credited AS (
  SELECT order_id, ref FROM (
    SELECT o.order_id, t.ref, row_number() OVER (
        PARTITION BY o.order_id
        ORDER BY t.kinesis_timestamp DESC, t.sequence_number DESC, t.ref DESC) AS rn
    FROM orders o JOIN touches t ON t.user_id = o.customer_id AND t.kinesis_timestamp <= o.created_at) r
  WHERE rn = 1
)
SELECT CAST(date_trunc('month', timezone('UTC', o.created_at)) AS DATE) AS order_month, c.ref AS channel,
       count(*) AS orders, count(DISTINCT o.customer_id) AS buyers,
       CAST(sum(o.quantity * CASE WHEN regexp_full_match(trim(o.unit_price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                                  THEN TRY_CAST(trim(o.unit_price, ' ') AS DECIMAL(18, 6)) END) AS DOUBLE) AS revenue
FROM orders o LEFT JOIN credited c ON c.order_id = o.order_id
GROUP BY 1, 2
