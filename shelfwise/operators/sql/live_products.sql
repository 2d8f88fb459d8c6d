-- uses: product_frame
SELECT product_id, category, d AS days_until_expiry, velocity, COALESCE(days_since_last_sale, 999) AS days_since_last_sale,
       COALESCE(transaction_count, 0)::BIGINT AS transaction_count, disc AS current_discount_percent,
       inv AS inventory_quantity, threshold, is_dead_stock_risk
FROM scored WHERE d > 0
