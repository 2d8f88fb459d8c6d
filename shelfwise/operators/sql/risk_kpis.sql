-- uses: product_frame
SELECT COUNT(*)::BIGINT AS products, COUNT(*) FILTER (WHERE is_dead_stock_risk = 1)::BIGINT AS flagged,
       CASE WHEN COUNT(*) = 0 THEN 0e0 ELSE 100e0 * COUNT(*) FILTER (WHERE is_dead_stock_risk = 1) / COUNT(*) END AS flagged_pct,
       COUNT(*) FILTER (WHERE d <= 7)::BIGINT AS expiring_7, COUNT(*) FILTER (WHERE d <= 30)::BIGINT AS expiring_30,
       AVG(weighted_risk) AS mean_risk, COUNT(*) FILTER (WHERE weighted_risk > 0.7)::BIGINT AS high_risk,
       AVG(d) FILTER (WHERE is_dead_stock_risk = 1) AS mean_days_flagged
FROM scored WHERE d > 0
