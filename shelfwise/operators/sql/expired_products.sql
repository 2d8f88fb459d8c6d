-- uses: product_frame
, rows AS (SELECT category, inv, inv * cost_price AS value FROM prod WHERE d < 0),
per AS (
  SELECT category, COUNT(*)::BIGINT AS products, SUM(inv)::BIGINT AS units, SUM(value)::DECIMAL(38,2) AS value
  FROM rows GROUP BY category
  UNION ALL
  SELECT NULL, COUNT(*)::BIGINT, COALESCE(SUM(inv), 0)::BIGINT, COALESCE(SUM(value), 0)::DECIMAL(38,2) FROM rows
),
total AS (SELECT COALESCE(SUM(value), 0) AS grand FROM rows)
SELECT category, products, units, value,
       CASE WHEN grand = 0 THEN 0e0 ELSE 100e0 * value::DOUBLE / grand::DOUBLE END AS value_share_pct
FROM per CROSS JOIN total
