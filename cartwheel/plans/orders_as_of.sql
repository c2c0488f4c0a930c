-- Orders as they stood at 2024-07-01 00:00:00 UTC, read from the history.
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at
FROM ({{order_history}}) h
WHERE __START_AT <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2024-07-01 00:00:00+00' < __END_AT)
