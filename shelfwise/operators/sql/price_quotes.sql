-- uses: product_frame
SELECT product_id, price_mrp, urgency_score, disc AS current_discount, recommended_discount,
       round(price_mrp * (100 - current_discount_percent) * 0.01, 2)::DECIMAL(12,2) AS current_price,
       round(price_mrp * (100 - recommended_discount::DECIMAL(7,2)) * 0.01, 2)::DECIMAL(12,2) AS recommended_price,
       round(price_mrp * (recommended_discount - disc)::DECIMAL(7,2) * 0.01, 2)::DECIMAL(12,2) AS savings
FROM scored
