-- uses: product_frame
SELECT product_id, d AS days_until_expiry, tiered_risk AS risk_score FROM scored
