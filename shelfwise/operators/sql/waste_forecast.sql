-- uses: product_frame
, lots AS (
  SELECT ((expiry_date - date_trunc('week', DATE '2025-07-16')::DATE) // 7 + 1)::INT AS week_number, category, inv, cost_price,
         greatest(0e0, inv - velocity * d) AS unsold
  FROM scored WHERE d > 0
)
SELECT week_number, date_trunc('week', DATE '2025-07-16')::DATE + 7 * (week_number - 1) AS week_start, category,
       COUNT(*) AS lots, SUM(inv)::BIGINT AS stock_units, SUM(unsold) AS expected_unsold,
       SUM(unsold * cost_price::DOUBLE) AS expected_loss
FROM lots WHERE week_number <= 8 GROUP BY ALL
