-- uses: product_frame
, o AS (SELECT DISTINCT * FROM order_requests),
checked AS (
  SELECT o.order_id, o.quantity, s.price_mrp, s.recommended_discount,
         CASE WHEN o.quantity IS NULL OR o.quantity < 1 THEN 'bad_quantity'
              WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN o.quantity > COALESCE(p.inventory_quantity, 200) THEN 'insufficient_stock'
              WHEN o.user_id NOT IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL) THEN 'unknown_user'
              ELSE 'accepted' END AS status
  FROM o LEFT JOIN products p ON p.product_id = o.product_id LEFT JOIN scored s ON s.product_id = o.product_id
)
SELECT order_id, status,
       CASE WHEN status = 'accepted' THEN recommended_discount END AS discount_percent,
       CASE WHEN status = 'accepted'
            THEN round(price_mrp * (100 - recommended_discount::DECIMAL(5,2)) * 0.01, 2) END::DECIMAL(10,2)
         AS price_paid_per_unit,
       CASE WHEN status = 'accepted'
            THEN round(price_mrp * (100 - recommended_discount::DECIMAL(5,2)) * 0.01 * quantity, 2) END::DECIMAL(10,2)
         AS total_price_paid,
       CASE WHEN status = 'accepted' THEN (CASE WHEN recommended_discount > 0 THEN 1 ELSE 0 END) END::INT
         AS user_engaged_with_deal
FROM checked
