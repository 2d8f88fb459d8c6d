-- uses: product_frame
SELECT COALESCE(SUM(inv), 0)::BIGINT AS units, COALESCE(SUM(inv * cost_price), 0)::DECIMAL(38,2) AS cost
FROM prod WHERE expiry_date >= DATE '2025-07-16'
