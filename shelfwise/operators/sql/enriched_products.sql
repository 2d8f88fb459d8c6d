-- uses: product_frame
SELECT product_id, category, d AS days_until_expiry, units_sold, revenue::DECIMAL(20,2) AS revenue, avg_discount,
       engagement_rate, velocity, transaction_count,
       CASE WHEN initial_inventory_quantity IS NULL OR initial_inventory_quantity = 0 THEN 0e0
            ELSE units_sold::DOUBLE / initial_inventory_quantity END AS turnover_rate,
       CASE WHEN rule_reason IS NULL THEN 0 ELSE 1 END AS calculated_dead_stock_risk,
       tiered_risk AS risk_score
FROM scored
