-- uses: product_frame
SELECT product_id, category, d AS days_until_expiry, static_flag AS is_dead_stock_risk
FROM scored WHERE static_flag = 1 OR d <= 30
ORDER BY d, product_id
