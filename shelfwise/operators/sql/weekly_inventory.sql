-- uses: product_frame
, weeks AS (
  SELECT w AS week_number, (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT) AS week_start,
         (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT + 6) AS week_end
  FROM range(1, 7) t(w)
),
alive AS (
  SELECT w.week_number, p.product_id, p.inv, p.cost_price
  FROM weeks w JOIN prod p ON p.packaging_date <= w.week_end AND p.expiry_date >= w.week_start
),
stock AS (
  SELECT week_number, COUNT(*) AS products, SUM(inv) AS stock_units, SUM(inv * cost_price) AS stock_cost
  FROM alive GROUP BY week_number
),
sold AS (
  SELECT a.week_number, SUM(s.quantity) AS units_sold, SUM(s.quantity * a.cost_price) AS cost_sold,
         SUM(s.total_price_paid) AS revenue
  FROM sales s JOIN weeks w ON s.purchase_date BETWEEN w.week_start AND w.week_end
  JOIN alive a ON a.product_id = s.product_id AND a.week_number = w.week_number
  GROUP BY a.week_number
)
SELECT w.week_number::INT AS week_number, w.week_start, w.week_end,
       COALESCE(st.products, 0)::BIGINT AS products, COALESCE(st.stock_units, 0)::BIGINT AS stock_units,
       COALESCE(st.stock_cost, 0)::DECIMAL(38,2) AS stock_cost, COALESCE(so.units_sold, 0)::BIGINT AS units_sold,
       COALESCE(so.cost_sold, 0)::DECIMAL(38,2) AS cost_sold, COALESCE(so.revenue, 0)::DECIMAL(38,2) AS revenue,
       CASE WHEN COALESCE(st.stock_units, 0) = 0 THEN 0e0 ELSE 100e0 * COALESCE(so.units_sold, 0) / st.stock_units END
         AS utilisation_qty_pct,
       CASE WHEN COALESCE(st.stock_cost, 0) = 0 THEN 0e0
            ELSE 100e0 * COALESCE(so.cost_sold, 0)::DOUBLE / st.stock_cost::DOUBLE END AS utilisation_cost_pct
FROM weeks w LEFT JOIN stock st USING (week_number) LEFT JOIN sold so USING (week_number)
ORDER BY week_number
