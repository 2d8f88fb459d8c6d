-- uses: product_frame
SELECT product_id, disc AS current_discount, urgency_score, recommended_discount,
       recommended_discount - disc AS discount_increase,
       CASE WHEN reasons = '' THEN 'Standard pricing optimization' ELSE reasons END AS reasoning
FROM scored
