-- Every calendar day between the first and last current order day.
WITH b AS (SELECT MIN(order_date) AS lo, MAX(order_date) AS hi FROM ({{priced_current_orders}}) c),
d AS (SELECT CAST(g AS DATE) AS calendar_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) s(g))
SELECT CAST(year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS INTEGER) AS date_key,
       calendar_date, CAST(year(calendar_date) AS INTEGER) AS year, CAST(month(calendar_date) AS INTEGER) AS month,
       CAST(day(calendar_date) AS INTEGER) AS day, CAST(isodow(calendar_date) AS INTEGER) AS day_of_week,
       isodow(calendar_date) IN (6, 7) AS is_weekend,
       CAST(date_trunc('month', calendar_date) AS DATE) AS month_start
FROM d
