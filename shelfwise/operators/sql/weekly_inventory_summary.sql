-- uses: product_frame
, weeks AS (
  SELECT w AS week_number, (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT) AS week_start,
         (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT + 6) AS week_end
  FROM range(1, 7) t(w)
),
alive AS (
  SELECT w.week_number, p.product_id FROM weeks w JOIN prod p ON p.packaging_date <= w.week_end AND p.expiry_date >= w.week_start
),
sold AS (
  SELECT COALESCE(SUM(s.quantity), 0)::DOUBLE AS total_sold
  FROM sales s JOIN weeks w ON s.purchase_date BETWEEN w.week_start AND w.week_end
  JOIN alive a ON a.product_id = s.product_id AND a.week_number = w.week_number
),
cur AS (SELECT COALESCE(SUM(inv), 0)::DOUBLE AS units FROM prod WHERE expiry_date >= DATE '2025-07-16')
SELECT 'qty' AS metric, round(total_sold, 2) AS total_sold, round(total_sold / 6e0, 2) AS weekly_mean,
       round(units, 2) AS current_stock, 6 AS weeks_analysed, 'units' AS unit_label
FROM sold, cur
