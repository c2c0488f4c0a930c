-- Order fact with surrogate keys to customer, product and date dimensions.
WITH cust AS (SELECT DISTINCT customer_id FROM ({{clean_customers}}) c)
SELECT o.order_id,
       CASE WHEN cu.customer_id IS NOT NULL THEN
         CAST(CAST(('0x' || substr(md5(cu.customer_id), 1, 16)) AS UBIGINT) % 9223372036854775808 AS BIGINT) END AS customer_key,
       CAST(CAST(('0x' || substr(md5(o.product_id), 1, 16)) AS UBIGINT) % 9223372036854775808 AS BIGINT) AS product_key,
       CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_key,
       o.quantity, CAST(o.price AS DOUBLE) AS unit_amount, CAST(o.rev AS DOUBLE) AS revenue, o.status
FROM ({{priced_current_orders}}) o LEFT JOIN cust cu ON o.customer_id = cu.customer_id
