-- uses: product_frame
SELECT product_id, d AS days_until_expiry, threshold, base_urgency, urgency_score FROM scored
