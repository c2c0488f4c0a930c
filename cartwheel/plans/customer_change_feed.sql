-- Change feed of the customer master between exports before 2024-07-01 and before 2025-01-01.
WITH src AS (SELECT * FROM crm_exports WHERE customer_id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY exported_at DESC, export_file DESC, email DESC NULLS LAST, phone DESC NULLS LAST,
               ssn DESC NULLS LAST, date_of_birth DESC NULLS LAST, country DESC NULLS LAST,
               signup_date DESC NULLS LAST, age DESC NULLS LAST, lifetime_value DESC NULLS LAST) AS rn
  FROM src WHERE exported_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
),
ranked2 AS (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY exported_at DESC, export_file DESC, email DESC NULLS LAST, phone DESC NULLS LAST,
               ssn DESC NULLS LAST, date_of_birth DESC NULLS LAST, country DESC NULLS LAST,
               signup_date DESC NULLS LAST, age DESC NULLS LAST, lifetime_value DESC NULLS LAST) AS rn
  FROM src WHERE exported_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
b AS (SELECT * FROM ranked WHERE rn = 1),
a AS (SELECT * FROM ranked2 WHERE rn = 1),
j AS (
  SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id, a.customer_id IS NOT NULL AS in_a,
         b.customer_id IS NOT NULL AS in_b,
         a.email AS a_email, a.phone AS a_phone, a.ssn AS a_ssn, a.date_of_birth AS a_dob,
         a.country AS a_country, a.signup_date AS a_signup, a.age AS a_age, a.lifetime_value AS a_ltv,
         b.email AS b_email, b.phone AS b_phone, b.ssn AS b_ssn, b.date_of_birth AS b_dob,
         b.country AS b_country, b.signup_date AS b_signup, b.age AS b_age, b.lifetime_value AS b_ltv,
         (a.email IS NOT DISTINCT FROM b.email AND a.phone IS NOT DISTINCT FROM b.phone
          AND a.ssn IS NOT DISTINCT FROM b.ssn AND a.date_of_birth IS NOT DISTINCT FROM b.date_of_birth
          AND a.country IS NOT DISTINCT FROM b.country AND a.signup_date IS NOT DISTINCT FROM b.signup_date
          AND a.age IS NOT DISTINCT FROM b.age AND a.lifetime_value IS NOT DISTINCT FROM b.lifetime_value) AS same
  FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
)
SELECT customer_id, 'insert' AS change_type, a_email AS email, a_phone AS phone, a_ssn AS ssn,
       a_dob AS date_of_birth, a_country AS country, a_signup AS signup_date, a_age AS age,
       a_ltv AS lifetime_value FROM j WHERE NOT in_b
UNION ALL
SELECT customer_id, 'delete', b_email, b_phone, b_ssn, b_dob, b_country, b_signup, b_age, b_ltv
FROM j WHERE NOT in_a
UNION ALL
SELECT customer_id, 'update_preimage', b_email, b_phone, b_ssn, b_dob, b_country, b_signup, b_age, b_ltv
FROM j WHERE in_a AND in_b AND NOT same
UNION ALL
SELECT customer_id, 'update_postimage', a_email, a_phone, a_ssn, a_dob, a_country, a_signup, a_age, a_ltv
FROM j WHERE in_a AND in_b AND NOT same
