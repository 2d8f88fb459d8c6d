-- uses: product_frame
, weeks AS (
  SELECT w AS week_number, (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT) AS week_start,
         (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT + 6) AS week_end
  FROM range(1, 7) t(w)
),
stock AS (
  SELECT w.week_number, COALESCE(SUM(p.inv), 0) AS stock_units, COALESCE(SUM(p.inv * p.cost_price), 0) AS stock_cost
  FROM weeks w LEFT JOIN prod p ON p.packaging_date <= w.week_end AND p.expiry_date >= w.week_start
  GROUP BY w.week_number
),
expired AS (
  SELECT w.week_number, COUNT(p.product_id) AS expired_count, COALESCE(SUM(p.inv * p.cost_price), 0) AS cost_value
  FROM weeks w LEFT JOIN prod p ON p.expiry_date BETWEEN w.week_start AND w.week_end
  GROUP BY w.week_number
),
wk AS (SELECT * FROM stock JOIN expired USING (week_number)),
rows AS (
  SELECT week_number::INT AS week_number,
         CASE WHEN stock_units = 0 THEN NULL ELSE 100e0 * expired_count / stock_units END AS waste_rate_pct,
         CASE WHEN stock_cost = 0 THEN NULL ELSE 100e0 * cost_value::DOUBLE / stock_cost::DOUBLE END AS value_rate_pct,
         CASE WHEN expired_count = 0 THEN NULL ELSE cost_value::DOUBLE / expired_count END AS value_per_expired
  FROM wk
  UNION ALL
  SELECT NULL,
         CASE WHEN AVG(stock_units) = 0 THEN NULL ELSE 100e0 * SUM(expired_count) / AVG(stock_units::DOUBLE) END,
         CASE WHEN AVG(stock_cost) = 0 THEN NULL ELSE 100e0 * SUM(cost_value)::DOUBLE / AVG(stock_cost::DOUBLE) END,
         CASE WHEN SUM(expired_count) = 0 THEN NULL ELSE SUM(cost_value)::DOUBLE / SUM(expired_count) END
  FROM wk
)
SELECT *, CASE WHEN waste_rate_pct IS NULL THEN NULL WHEN waste_rate_pct < 5 THEN 'low'
               WHEN waste_rate_pct <= 10 THEN 'medium' ELSE 'high' END AS band
FROM rows
