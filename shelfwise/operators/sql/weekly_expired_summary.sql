-- uses: product_frame
, w AS (SELECT date_trunc('week', DATE '2025-07-16')::DATE AS w1),
rows AS (
  SELECT category, inv, inv * price_mrp AS value FROM prod, w
  WHERE expiry_date BETWEEN w1 - 35 AND w1 + 6
)
SELECT category, COUNT(*)::BIGINT AS expired_count, COALESCE(SUM(value), 0)::DECIMAL(38,2) AS value,
       COUNT(*) / 6e0 AS weekly_mean_count, COALESCE(SUM(value), 0)::DOUBLE / 6e0 AS weekly_mean_value
FROM rows GROUP BY category
UNION ALL
SELECT NULL, COUNT(*)::BIGINT, COALESCE(SUM(value), 0)::DECIMAL(38,2), COUNT(*) / 6e0, COALESCE(SUM(value), 0)::DOUBLE / 6e0
FROM rows
