-- uses: product_frame
, w AS (SELECT date_trunc('week', DATE '2025-07-16')::DATE AS w1),
alive_sales AS (
  SELECT s.quantity FROM sales s JOIN prod p ON p.product_id = s.product_id, w
  WHERE s.purchase_date BETWEEN w1 - 35 AND w1 + 6
    AND p.packaging_date <= w1 + 6 - 7 * ((((w1 + 6) - s.purchase_date) // 7)::INT)
    AND p.expiry_date >= w1 - 7 * ((((w1 + 6) - s.purchase_date) // 7)::INT)
),
m AS (SELECT COALESCE(SUM(quantity), 0) / 6e0 AS mean_weekly_units FROM alive_sales),
cur AS (SELECT COALESCE(SUM(inv), 0) AS units, COALESCE(SUM(inv * cost_price), 0) AS cost FROM prod
        WHERE expiry_date >= DATE '2025-07-16')
SELECT mean_weekly_units,
       CASE WHEN mean_weekly_units = 0 THEN NULL ELSE units / mean_weekly_units END AS weeks_of_cover,
       CASE WHEN units = 0 THEN NULL ELSE 52e0 * mean_weekly_units / units END AS annual_turnover,
       CASE WHEN units = 0 THEN NULL ELSE cost::DOUBLE / units END AS mean_unit_cost
FROM m, cur
