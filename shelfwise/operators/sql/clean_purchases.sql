WITH d AS (SELECT DISTINCT * FROM purchases)
SELECT transaction_id, user_id, product_id, purchase_date, quantity, price_paid_per_unit, total_price_paid,
       COALESCE(discount_percent, 0)::DECIMAL(5,2) AS discount_percent,
       CASE WHEN product_diet_type IS NULL THEN 'unknown' WHEN lower(trim(product_diet_type)) = 'eggs' THEN 'eggitarian'
            ELSE lower(trim(product_diet_type)) END AS product_diet_type,
       CASE WHEN user_diet_type IS NULL THEN 'unknown' WHEN lower(trim(user_diet_type)) = 'eggs' THEN 'eggitarian'
            ELSE lower(trim(user_diet_type)) END AS user_diet_type,
       days_to_expiry_at_purchase, COALESCE(user_engaged_with_deal, 0) AS user_engaged_with_deal
FROM d
WHERE quantity >= 1 AND total_price_paid > 0 AND price_paid_per_unit > 0
  AND product_id IN (SELECT product_id FROM products) AND user_id IN (SELECT user_id FROM shoppers)
