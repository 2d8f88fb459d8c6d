-- uses: product_frame
SELECT product_id, category, d AS days_until_expiry,
       CASE WHEN d <= 3 THEN 'CRITICAL' WHEN d <= 7 THEN 'HIGH' WHEN d <= 14 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       CASE WHEN d <= 3 THEN greatest(disc, 50e0) WHEN d <= 7 THEN greatest(disc, 30e0)
            WHEN d <= 14 THEN greatest(disc, 20e0) ELSE disc END AS recommended_discount,
       (inv * price_mrp)::DECIMAL(21,2) AS potential_loss, tiered_risk AS risk_score,
       CASE WHEN rule_reason IS NULL THEN 0 ELSE 1 END AS calculated_dead_stock_risk
FROM scored WHERE d > 0
ORDER BY risk_score DESC, d, product_id
