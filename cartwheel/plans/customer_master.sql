-- Customer master after merging every CRM export: the newest row per exact customer id.
SELECT customer_id, email, phone, ssn, date_of_birth, country, signup_date, age, lifetime_value,
       exported_at AS last_export_at
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY exported_at DESC, export_file DESC, email DESC NULLS LAST, phone DESC NULLS LAST,
               ssn DESC NULLS LAST, date_of_birth DESC NULLS LAST, country DESC NULLS LAST,
               signup_date DESC NULLS LAST, age DESC NULLS LAST, lifetime_value DESC NULLS LAST) AS rn
  FROM crm_exports WHERE customer_id IS NOT NULL
) r WHERE rn = 1
