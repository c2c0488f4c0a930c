-- Order history whose versions also end at the first table truncate after they start.
WITH h AS ({{order_history}}),
cuts AS (SELECT DISTINCT updated_at AS t FROM order_changes
         WHERE operation = 'TRUNCATE' AND updated_at IS NOT NULL),
nxt AS (SELECT h.*, (SELECT min(t) FROM cuts WHERE cuts.t > h.__START_AT) AS cut FROM h)
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at,
       __START_AT,
       CASE WHEN cut IS NULL THEN __END_AT WHEN __END_AT IS NULL THEN cut
            ELSE least(__END_AT, cut) END AS __END_AT
FROM nxt
