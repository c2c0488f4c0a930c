-- What the analyst role sees of clean customers.
SELECT customer_id, country, signup_date, age, lifetime_value, email_masked, phone_masked
FROM ({{clean_customers}}) c
