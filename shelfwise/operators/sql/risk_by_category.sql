-- uses: product_frame
SELECT category, COUNT(*)::BIGINT AS products, COUNT(*) FILTER (WHERE is_dead_stock_risk = 1)::BIGINT AS flagged,
       100e0 * COUNT(*) FILTER (WHERE is_dead_stock_risk = 1) / COUNT(*) AS flagged_pct
FROM scored WHERE d > 0 GROUP BY ROLLUP (category)
