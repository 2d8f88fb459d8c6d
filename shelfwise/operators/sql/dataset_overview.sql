-- uses: product_frame
SELECT (SELECT COUNT(*) FROM shoppers)::BIGINT AS shoppers,
       (SELECT COUNT(*) FROM products)::BIGINT AS products,
       (SELECT COUNT(*) FROM sales)::BIGINT AS sales,
       (SELECT COUNT(*) FROM products WHERE expiry_date - DATE '2025-07-16' <= 0)::BIGINT AS expired,
       (SELECT COUNT(*) FROM products WHERE expiry_date - DATE '2025-07-16' BETWEEN 1 AND 7)::BIGINT AS expiring_7,
       (SELECT COUNT(*) FROM products WHERE expiry_date - DATE '2025-07-16' BETWEEN 1 AND 30)::BIGINT AS expiring_30,
       (SELECT COUNT(DISTINCT user_id) FROM sales)::BIGINT AS buyers,
       (SELECT AVG(COALESCE(discount_percent, 0)::DOUBLE) FROM sales) AS mean_discount,
       (SELECT AVG(CASE WHEN user_engaged_with_deal = 1 THEN 1e0 ELSE 0e0 END) FROM sales) AS engagement_rate,
       (SELECT COUNT(*) FROM sales WHERE discount_percent > 0)::BIGINT AS discounted_sales,
       (SELECT SUM(total_price_paid) FROM sales)::DECIMAL(38,2) AS revenue
