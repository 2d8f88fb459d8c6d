-- uses: product_frame
SELECT product_id, CASE WHEN rule_reason IS NULL THEN 0 ELSE 1 END AS calculated_dead_stock_risk,
       rule_reason AS reason
FROM scored
