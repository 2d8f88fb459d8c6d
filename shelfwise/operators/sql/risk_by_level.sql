-- uses: product_frame
, r AS (
  SELECT *, CASE WHEN tiered_risk >= 0.75 THEN 'CRITICAL' WHEN tiered_risk >= 0.5 THEN 'HIGH'
                 WHEN tiered_risk >= 0.25 THEN 'MEDIUM' ELSE 'LOW' END AS score_level
  FROM scored WHERE d > 0
)
SELECT product_id, category, d AS days_until_expiry, tiered_risk AS risk_score, score_level, threshold,
       (inv * price_mrp)::DECIMAL(21,2) AS potential_loss
FROM r WHERE score_level IN ('HIGH', 'CRITICAL')
