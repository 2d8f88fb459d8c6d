-- uses: product_frame
SELECT category, COUNT(*)::BIGINT AS products, SUM(inv)::BIGINT AS stock,
       SUM(total_cost)::DECIMAL(38,2) AS inventory_value, SUM(revenue)::DECIMAL(38,2) AS revenue,
       COUNT(*) FILTER (WHERE rule_reason IS NOT NULL)::BIGINT AS at_risk,
       COUNT(*) FILTER (WHERE d < 0)::BIGINT AS expired,
       AVG(CASE WHEN initial_inventory_quantity IS NULL OR initial_inventory_quantity = 0 THEN 0e0
                ELSE units_sold::DOUBLE / initial_inventory_quantity END) AS mean_turnover,
       AVG(d::DOUBLE) AS mean_days_until_expiry, AVG(disc) AS mean_discount, AVG(engagement_rate) AS mean_engagement
FROM scored GROUP BY category
