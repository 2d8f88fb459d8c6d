WITH p AS (
  SELECT product_id, (expiry_date - DATE '2025-07-16')::INT AS d,
         CASE WHEN expiry_date - DATE '2025-07-16' BETWEEN 3 AND 20
              THEN trunc(pow(1e0 - (expiry_date - DATE '2025-07-16' - 3) / 17e0, 2) * 50e0)::INT ELSE 0 END AS base
  FROM products
)
SELECT s.user_id, p.product_id, p.d AS days_until_expiry, least(p.base, 20)::INT AS discount
FROM (SELECT DISTINCT user_id, product_id FROM seen_offers) s JOIN p ON s.product_id = p.product_id
UNION ALL
SELECT NULL, product_id, d, base FROM p
