WITH loaded AS (
  SELECT DISTINCT transaction_id, product_id, quantity, total_price_paid, created_at
  FROM purchases WHERE quantity >= 1 AND created_at < TIMESTAMP '2025-07-02'
),
past AS (SELECT * FROM products_history WHERE snapshot_date <= DATE '2025-07-02'),
counted AS (
  SELECT product_id, snapshot_date, inventory_quantity FROM past WHERE inventory_quantity IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC, inventory_quantity DESC) = 1
),
shown AS (
  SELECT product_id, current_discount_percent FROM past WHERE current_discount_percent IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY snapshot_date DESC, current_discount_percent DESC) = 1
)
SELECT p.product_id,
       GREATEST(COALESCE(c.inventory_quantity, p.initial_inventory_quantity) - (
         SELECT COALESCE(SUM(l.quantity), 0) FROM loaded l WHERE l.product_id = p.product_id
         AND l.created_at >= COALESCE(c.snapshot_date, DATE '1900-01-01')::TIMESTAMP), 0)::BIGINT AS inventory_quantity,
       COALESCE(s.current_discount_percent, 0)::DECIMAL(5,2) AS current_discount_percent,
       (SELECT COALESCE(SUM(l.total_price_paid), 0) FROM loaded l WHERE l.product_id = p.product_id)::DECIMAL(38,2) AS revenue_generated
FROM products p LEFT JOIN counted c ON c.product_id = p.product_id LEFT JOIN shown s ON s.product_id = p.product_id
WHERE p.packaging_date <= DATE '2025-07-02'
