-- Type 2 history of orders: one version per kept INSERT or UPDATE until the next kept change.
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at,
       updated_at AS __START_AT, next_at AS __END_AT
FROM (
  SELECT *, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS next_at
  FROM ({{resolved_order_changes}}) r
) v
WHERE operation <> 'DELETE'
