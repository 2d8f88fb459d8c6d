-- uses: product_frame
SELECT user_id, product_id,
       SUM(quantity)::DOUBLE + 0.5e0 * AVG(COALESCE(user_engaged_with_deal, 0)::DOUBLE) AS strength,
       AVG(quantity::DOUBLE) AS mean_quantity
FROM sales GROUP BY user_id, product_id
