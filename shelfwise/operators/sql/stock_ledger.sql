-- Running stock per lot over order requests in (received_at, order_id) order, as a recursive walk.
WITH RECURSIVE o AS (SELECT DISTINCT * FROM order_requests),
known AS (
  SELECT o.order_id, o.product_id, o.quantity, COALESCE(p.inventory_quantity, 200)::BIGINT AS start_stock,
         o.user_id IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL) AS known_user,
         row_number() OVER (PARTITION BY o.product_id ORDER BY o.received_at, o.order_id) AS seq
  FROM o JOIN products p ON p.product_id = o.product_id
),
walk AS (
  SELECT k.order_id, k.product_id, k.seq, k.quantity, k.known_user, k.start_stock AS before,
         CASE WHEN k.quantity >= 1 AND k.quantity <= k.start_stock AND k.known_user
              THEN k.start_stock - k.quantity ELSE k.start_stock END AS after
  FROM known k WHERE k.seq = 1
  UNION ALL
  SELECT k.order_id, k.product_id, k.seq, k.quantity, k.known_user, w.after,
         CASE WHEN k.quantity >= 1 AND k.quantity <= w.after AND k.known_user THEN w.after - k.quantity ELSE w.after END
  FROM walk w JOIN known k ON k.product_id = w.product_id AND k.seq = w.seq + 1
)
SELECT order_id, product_id,
       CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' WHEN quantity > before THEN 'insufficient_stock'
            WHEN NOT known_user THEN 'unknown_user' ELSE 'accepted' END AS status,
       after AS stock_after
FROM walk
UNION ALL
SELECT order_id, product_id,
       CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' ELSE 'unknown_product' END, NULL::BIGINT
FROM o WHERE product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
