-- Current state of every order whose latest kept change is not a delete.
SELECT order_id, customer_id, product_id, quantity, unit_price, status, created_at, updated_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY updated_at DESC,
               CASE operation WHEN 'DELETE' THEN 3 WHEN 'UPDATE' THEN 2 ELSE 1 END DESC,
               status DESC NULLS LAST, unit_price DESC NULLS LAST, quantity DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
               created_at DESC NULLS LAST) AS rn
  FROM order_changes
  WHERE operation IN ('INSERT', 'UPDATE', 'DELETE')
    AND order_id IS NOT NULL AND updated_at IS NOT NULL
) ranked
WHERE rn = 1 AND operation <> 'DELETE'
