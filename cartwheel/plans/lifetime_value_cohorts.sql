-- Cumulative revenue per signup-month cohort by whole months since signup.
WITH m AS (SELECT customer_id, order_month, SUM(rev) AS rev FROM ({{priced_current_orders}}) c
           WHERE customer_id IS NOT NULL GROUP BY customer_id, order_month),
co AS (SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
       FROM ({{clean_customers}}) c WHERE signup_date IS NOT NULL),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM co GROUP BY cohort_month),
cells AS (
  SELECT co.cohort_month,
         CAST((year(m.order_month) - year(co.cohort_month)) * 12 + month(m.order_month) - month(co.cohort_month) AS INTEGER) AS months_since,
         SUM(m.rev) AS rev, COUNT(*) AS buyers
  FROM m JOIN co ON m.customer_id = co.customer_id
  GROUP BY 1, 2
),
cum AS (SELECT cells.*, sz.cohort_size,
               SUM(rev) OVER (PARTITION BY cells.cohort_month ORDER BY months_since
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
        FROM cells JOIN sz ON cells.cohort_month = sz.cohort_month WHERE months_since >= 0)
SELECT cohort_month, months_since, cohort_size, buyers, CAST(rev AS DOUBLE) AS revenue,
       CAST(cum AS DOUBLE) AS cumulative_revenue,
       CAST(cum AS DOUBLE) / CAST(cohort_size AS DOUBLE) AS cumulative_revenue_per_customer
FROM cum
