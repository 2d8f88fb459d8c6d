-- uses: product_frame
SELECT product_id, d AS days_until_expiry, velocity, static_flag AS is_dead_stock_risk FROM scored
