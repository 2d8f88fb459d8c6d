-- uses: product_frame
, lots AS (
  SELECT *, CASE WHEN d < 0 THEN 'expired' WHEN rule_reason IS NOT NULL THEN 'at_risk' ELSE 'alive' END AS status,
         inv * cost_price AS lot_cost
  FROM scored
),
labelled AS (
  SELECT status AS label, inv, lot_cost FROM lots
  UNION ALL SELECT 'total', inv, lot_cost FROM lots
  UNION ALL SELECT 'expiring_7', inv, lot_cost FROM lots WHERE d BETWEEN 0 AND 7
),
names AS (SELECT unnest(['alive', 'at_risk', 'expired', 'total', 'expiring_7']) AS status),
agg AS (SELECT label, COUNT(*) AS products, SUM(inv) AS units, SUM(lot_cost) AS cost FROM labelled GROUP BY label),
total AS (SELECT COALESCE(SUM(lot_cost), 0) AS total_cost FROM lots)
SELECT n.status, COALESCE(a.products, 0)::BIGINT AS products, COALESCE(a.units, 0)::BIGINT AS units,
       COALESCE(a.cost, 0)::DECIMAL(38,2) AS cost,
       CASE WHEN t.total_cost = 0 THEN 0e0 ELSE round(100 * COALESCE(a.cost, 0) / t.total_cost, 2)::DOUBLE END AS cost_pct
FROM names n LEFT JOIN agg a ON a.label = n.status CROSS JOIN total t
