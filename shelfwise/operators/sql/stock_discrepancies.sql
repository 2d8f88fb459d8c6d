-- uses: product_frame
, loaded AS (SELECT DISTINCT transaction_id, product_id, quantity, created_at FROM purchases WHERE quantity >= 1),
counted AS (SELECT DISTINCT product_id, snapshot_date, inventory_quantity FROM products_history WHERE inventory_quantity IS NOT NULL),
compared AS (
  SELECT c.*, p.cost_price, p.initial_inventory_quantity::BIGINT - (
           SELECT COALESCE(SUM(l.quantity), 0)::BIGINT FROM loaded l
           WHERE l.product_id = c.product_id AND l.created_at < c.snapshot_date::TIMESTAMP) AS expected_quantity
  FROM counted c JOIN prod p ON p.product_id = c.product_id
)
SELECT product_id, snapshot_date, inventory_quantity, expected_quantity,
       inventory_quantity - expected_quantity AS difference,
       ((inventory_quantity - expected_quantity) * cost_price)::DECIMAL(38,2) AS value
FROM compared WHERE inventory_quantity <> expected_quantity
