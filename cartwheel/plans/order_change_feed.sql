-- Change feed of orders between their states at 2024-06-01 and 2024-07-01 (UTC).
WITH h AS ({{order_history}}),
b AS (SELECT * FROM h WHERE __START_AT <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
      AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-06-01 00:00:00+00' < __END_AT)),
a AS (SELECT * FROM h WHERE __START_AT <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
      AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-07-01 00:00:00+00' < __END_AT)),
j AS (
  SELECT COALESCE(a.order_id, b.order_id) AS order_id, a.order_id IS NOT NULL AS in_a,
         b.order_id IS NOT NULL AS in_b,
         a.customer_id AS a_c, a.product_id AS a_p, a.quantity AS a_q, a.unit_price AS a_u,
         a.status AS a_s, a.created_at AS a_cr, a.updated_at AS a_up,
         b.customer_id AS b_c, b.product_id AS b_p, b.quantity AS b_q, b.unit_price AS b_u,
         b.status AS b_s, b.created_at AS b_cr, b.updated_at AS b_up,
         (a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.product_id IS NOT DISTINCT FROM b.product_id
          AND a.quantity IS NOT DISTINCT FROM b.quantity AND a.unit_price IS NOT DISTINCT FROM b.unit_price
          AND a.status IS NOT DISTINCT FROM b.status AND a.created_at IS NOT DISTINCT FROM b.created_at
          AND a.updated_at IS NOT DISTINCT FROM b.updated_at) AS same
  FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
)
SELECT order_id, 'insert' AS change_type, a_c AS customer_id, a_p AS product_id, a_q AS quantity,
       a_u AS unit_price, a_s AS status, a_cr AS created_at, a_up AS updated_at FROM j WHERE NOT in_b
UNION ALL
SELECT order_id, 'delete', b_c, b_p, b_q, b_u, b_s, b_cr, b_up FROM j WHERE NOT in_a
UNION ALL
SELECT order_id, 'update_preimage', b_c, b_p, b_q, b_u, b_s, b_cr, b_up FROM j WHERE in_a AND in_b AND NOT same
UNION ALL
SELECT order_id, 'update_postimage', a_c, a_p, a_q, a_u, a_s, a_cr, a_up FROM j WHERE in_a AND in_b AND NOT same
