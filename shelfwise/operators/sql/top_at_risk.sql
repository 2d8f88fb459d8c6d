-- uses: product_frame
, near AS (
  SELECT 'nearest_expiry' AS list_name, row_number() OVER (ORDER BY d, product_id)::INT AS rank, product_id,
         d AS days_until_expiry, weighted_risk AS risk_score
  FROM scored WHERE d > 0 AND is_dead_stock_risk = 1 ORDER BY rank LIMIT 10
),
high AS (
  SELECT 'highest_score' AS list_name,
         row_number() OVER (ORDER BY round(weighted_risk, 9) DESC, product_id)::INT AS rank, product_id,
         d AS days_until_expiry, weighted_risk AS risk_score
  FROM scored WHERE d > 0 ORDER BY rank LIMIT 10
)
SELECT * FROM near UNION ALL SELECT * FROM high
