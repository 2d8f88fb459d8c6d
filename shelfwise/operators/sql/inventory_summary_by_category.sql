-- uses: product_frame
, lots AS (
  SELECT *, CASE WHEN d < 0 THEN 'expired' WHEN rule_reason IS NOT NULL THEN 'at_risk' ELSE 'alive' END AS status,
         inv * cost_price AS lot_cost
  FROM scored
)
SELECT category,
       COUNT(*) FILTER (WHERE status = 'alive')::BIGINT AS alive_products,
       COALESCE(SUM(lot_cost) FILTER (WHERE status = 'alive'), 0)::DECIMAL(38,2) AS alive_cost,
       COUNT(*) FILTER (WHERE status = 'at_risk')::BIGINT AS at_risk_products,
       COALESCE(SUM(lot_cost) FILTER (WHERE status = 'at_risk'), 0)::DECIMAL(38,2) AS at_risk_cost,
       COUNT(*) FILTER (WHERE status = 'expired')::BIGINT AS expired_products,
       COALESCE(SUM(lot_cost) FILTER (WHERE status = 'expired'), 0)::DECIMAL(38,2) AS expired_cost,
       COUNT(*)::BIGINT AS total_products, COALESCE(SUM(lot_cost), 0)::DECIMAL(38,2) AS total_cost
FROM lots GROUP BY category ORDER BY total_cost DESC, category
