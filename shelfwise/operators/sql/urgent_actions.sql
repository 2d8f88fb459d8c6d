-- uses: product_frame
SELECT product_id, category, d AS days_until_expiry, threshold, disc AS current_discount_percent,
       least(50e0, disc + 20e0) AS suggested_discount
FROM scored WHERE d > 0 AND d <= 7 AND is_dead_stock_risk = 1
ORDER BY d, product_id
