-- uses: product_frame
, shown AS (
  SELECT DISTINCT h.product_id, h.snapshot_date, h.current_discount_percent AS discount,
         least(p.expiry_date, DATE '2025-07-16') AS last_day
  FROM products_history h JOIN products p ON p.product_id = h.product_id
  WHERE h.current_discount_percent IS NOT NULL AND h.snapshot_date <= least(p.expiry_date, DATE '2025-07-16')
),
steps AS (SELECT *, lag(discount) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS old_discount FROM shown),
last_change AS (
  SELECT product_id, MAX(snapshot_date) AS change_date FROM steps WHERE discount <> old_discount GROUP BY product_id
),
periods AS (
  SELECT s.product_id, c.change_date, s.old_discount, s.discount AS new_discount, s.last_day,
         COALESCE((SELECT MAX(x.snapshot_date) FROM steps x
                   WHERE x.product_id = s.product_id AND x.discount <> x.old_discount AND x.snapshot_date < c.change_date),
                  (SELECT MIN(x.snapshot_date) FROM steps x WHERE x.product_id = s.product_id)) AS first_day
  FROM steps s JOIN last_change c ON c.product_id = s.product_id AND c.change_date = s.snapshot_date
),
counted AS (
  SELECT p.product_id, p.change_date, p.old_discount, p.new_discount,
         (p.change_date - p.first_day)::INT AS days_before, (p.last_day - p.change_date + 1)::INT AS days_after,
         COALESCE(SUM(s.quantity) FILTER (s.purchase_date >= p.first_day AND s.purchase_date < p.change_date), 0)::BIGINT
           AS units_before,
         COALESCE(SUM(s.quantity) FILTER (s.purchase_date BETWEEN p.change_date AND p.last_day), 0)::BIGINT AS units_after
  FROM periods p LEFT JOIN sales s ON s.product_id = p.product_id GROUP BY ALL
)
SELECT *, units_before / days_before AS daily_before, units_after / days_after AS daily_after,
       100 * (units_after / days_after - units_before / days_before) / nullif(units_before / days_before, 0) AS change_pct
FROM counted
