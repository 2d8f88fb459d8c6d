-- uses: product_frame
, weeks AS (
  SELECT w AS week_number, (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT) AS week_start,
         (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT + 6) AS week_end
  FROM range(1, 7) t(w)
),
per_cat AS (
  SELECT w.week_number, p.category, COUNT(*)::BIGINT AS expired_count, SUM(p.inv)::BIGINT AS units,
         SUM(p.inv * p.price_mrp)::DECIMAL(38,2) AS mrp_value, SUM(p.inv * p.cost_price)::DECIMAL(38,2) AS cost_value
  FROM weeks w JOIN prod p ON p.expiry_date BETWEEN w.week_start AND w.week_end
  GROUP BY w.week_number, p.category
),
per_week AS (
  SELECT week_number, SUM(expired_count) AS expired_count, SUM(units) AS units, SUM(mrp_value) AS mrp_value,
         SUM(cost_value) AS cost_value,
         map_from_entries(list({'k': category, 'v': {'expired_count': expired_count, 'units': units,
                                                     'mrp_value': mrp_value, 'cost_value': cost_value}})) AS by_category
  FROM per_cat GROUP BY week_number
)
SELECT w.week_number::INT AS week_number, w.week_start, w.week_end,
       COALESCE(p.expired_count, 0)::BIGINT AS expired_count, COALESCE(p.units, 0)::BIGINT AS units,
       COALESCE(p.mrp_value, 0)::DECIMAL(38,2) AS mrp_value, COALESCE(p.cost_value, 0)::DECIMAL(38,2) AS cost_value,
       COALESCE(p.by_category, MAP {}) AS by_category
FROM weeks w LEFT JOIN per_week p USING (week_number)
ORDER BY week_number
