-- Customer ids linked by spelling or email, directly or through others.
WITH RECURSIVE keys AS (
  SELECT DISTINCT customer_id, 'id ' || upper(trim(customer_id)) AS k FROM crm_exports WHERE customer_id IS NOT NULL
  UNION
  SELECT customer_id, 'email ' || lower(trim(email)) FROM crm_exports
  WHERE customer_id IS NOT NULL AND regexp_full_match(trim(email), '[^@]+@[^@]+\.[^@]+', 's')
),
links AS (
  SELECT DISTINCT a.customer_id AS x, b.customer_id AS y FROM keys a JOIN keys b ON a.k = b.k
),
reached AS (
  SELECT x, y FROM links
  UNION
  SELECT r.x, l.y FROM reached r JOIN links l ON r.y = l.x
)
SELECT x AS customer_id, min(y) AS person_id, count(*) AS group_size FROM reached GROUP BY x
