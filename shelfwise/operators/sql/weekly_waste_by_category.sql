-- uses: product_frame
, weeks AS (
  SELECT w::INT AS week_number, (date_trunc('week', DATE '2025-07-16')::DATE - 7 * (w - 1)::INT) AS week_start
  FROM range(1, 7) t(w)
),
counted AS (
  SELECT w.week_number, w.week_start, p.category,
         COUNT(*) FILTER (p.expiry_date BETWEEN w.week_start AND w.week_start + 6) AS expired_lots,
         COUNT(*) FILTER (p.packaging_date <= w.week_start + 6 AND p.expiry_date >= w.week_start) AS lots_on_hand,
         COALESCE(SUM(p.inv * p.cost_price) FILTER (p.expiry_date BETWEEN w.week_start AND w.week_start + 6), 0)::DECIMAL(38,2)
           AS expired_cost
  FROM weeks w, prod p GROUP BY ALL
)
SELECT week_number, week_start, category, expired_lots, lots_on_hand, expired_cost,
       100e0 * expired_lots / nullif(lots_on_hand, 0) AS waste_rate_pct,
       COALESCE(100e0 * expired_lots / nullif(SUM(expired_lots) OVER (PARTITION BY week_number), 0), 0) AS share_pct
FROM counted
