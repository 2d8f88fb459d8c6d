-- uses: shopper_frame
, vals AS (
  SELECT 'diet_type' AS column_name, diet_type AS value FROM shopper
  UNION ALL SELECT 'gender', gender FROM shopper
  UNION ALL SELECT 'prefers_discount', CASE WHEN prefers_discount THEN 'true' ELSE 'false' END FROM shopper
  UNION ALL SELECT 'category', category FROM products
  UNION ALL SELECT 'current_discount_percent', CAST(current_discount_percent::DECIMAL(5,2) AS VARCHAR) FROM products
)
SELECT column_name, value, COUNT(*)::BIGINT AS count FROM vals GROUP BY column_name, value
