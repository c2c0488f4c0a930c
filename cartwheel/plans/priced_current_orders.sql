-- Current orders with the plain decimal price, line revenue and UTC calendar keys.
SELECT *, quantity_dec * price AS rev
FROM (
  SELECT *, CAST(quantity AS DECIMAL(18,0)) AS quantity_dec,
         CASE WHEN regexp_full_match(trim(unit_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,6)) END AS price,
         CAST(timezone('UTC', created_at) AS DATE) AS order_date,
         CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS order_month
  FROM ({{current_orders}}) c
) p
