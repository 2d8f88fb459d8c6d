-- uses: product_frame
SELECT product_id, category, d AS days_until_expiry, threshold,
       CASE WHEN threshold = 0 THEN 0e0 ELSE least(greatest((threshold - d)::DOUBLE / threshold, 0e0), 1e0) END AS risk_score,
       inv AS inventory_quantity, disc AS current_discount_percent
FROM scored WHERE d > 0 AND is_dead_stock_risk = 1
ORDER BY d, product_id
