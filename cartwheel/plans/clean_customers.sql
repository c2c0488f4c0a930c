-- Latest valid CRM record per customer, typed and masked (run-time columns omitted).
WITH valid AS (
  SELECT * FROM crm_exports
  WHERE customer_id IS NOT NULL AND regexp_full_match(email, '[^@]+@[^@]+\.[^@]+')
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY exported_at DESC, export_file DESC, email DESC NULLS LAST, phone DESC NULLS LAST,
                 ssn DESC NULLS LAST, date_of_birth DESC NULLS LAST, country DESC NULLS LAST,
                 signup_date DESC NULLS LAST, age DESC NULLS LAST,
                 lifetime_value DESC NULLS LAST) AS rn
    FROM valid) l
  WHERE rn = 1
)
SELECT customer_id, country,
       CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(signup_date AS DATE) END AS signup_date,
       TRY_CAST(trunc(TRY_CAST(age AS DECIMAL(38,9))) AS INTEGER) AS age,
       CASE WHEN regexp_full_match(lifetime_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN TRY_CAST(lifetime_value AS DOUBLE) END AS lifetime_value,
       regexp_replace(email, '^([^@]{1,2})[^@]*(@.*)$', '\1***\2') AS email_masked,
       'XXXXXX' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 4) AS phone_masked,
       export_file AS source_file
FROM latest
