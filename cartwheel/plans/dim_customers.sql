-- Customer dimension with a 63-bit MD5 surrogate key.
SELECT CAST(CAST(('0x' || substr(md5(customer_id), 1, 16)) AS UBIGINT) % 9223372036854775808 AS BIGINT) AS customer_key,
       customer_id, country, signup_date, age, customer_segment
FROM ({{customer_360}}) c
