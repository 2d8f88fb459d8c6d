-- uses: product_frame
SELECT row_number() OVER (ORDER BY round(urgency_score, 9) DESC, d, product_id)::INT AS rank,
       product_id, category, d AS days_until_expiry, urgency_score, disc AS current_discount,
       recommended_discount,
       round(price_mrp * (100 - recommended_discount::DECIMAL(7,2)) * 0.01, 2)::DECIMAL(12,2) AS recommended_price,
       CASE WHEN reasons = '' THEN 'Standard pricing optimization' ELSE reasons END AS reasoning
FROM scored
WHERE d > 0 AND d <= 60 AND urgency_score >= 0.3
ORDER BY rank
LIMIT 20
