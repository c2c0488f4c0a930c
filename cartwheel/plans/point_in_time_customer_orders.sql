-- Each current order with the customer's CRM values as exported at or before the order time.
WITH cur AS (SELECT order_id, customer_id, created_at FROM ({{current_orders}}) c),
cand AS (
  SELECT cur.order_id, x.exported_at, x.country, x.lifetime_value, x.email,
         row_number() OVER (PARTITION BY cur.order_id
                            ORDER BY x.exported_at DESC, x.export_file DESC, x.country DESC NULLS LAST,
                                     x.lifetime_value DESC NULLS LAST, x.email DESC NULLS LAST) AS rn
  FROM cur JOIN crm_exports x ON x.customer_id = cur.customer_id AND x.exported_at <= cur.created_at
)
SELECT cur.order_id, cur.customer_id, cur.created_at, cand.exported_at AS known_at, cand.country,
       cand.lifetime_value, cand.email
FROM cur LEFT JOIN cand ON cur.order_id = cand.order_id AND cand.rn = 1
