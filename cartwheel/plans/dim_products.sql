-- Product dimension over current orders with a 63-bit MD5 surrogate key.
SELECT CAST(CAST(('0x' || substr(md5(product_id), 1, 16)) AS UBIGINT) % 9223372036854775808 AS BIGINT) AS product_key,
       product_id, MIN(created_at) AS first_order_at, MAX(created_at) AS last_order_at, COUNT(*) AS orders
FROM ({{current_orders}}) c WHERE product_id IS NOT NULL GROUP BY product_id
