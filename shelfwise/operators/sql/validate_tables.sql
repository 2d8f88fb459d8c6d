WITH v AS (
  SELECT 'shoppers' AS table_name, user_id AS row_key, 'not_null' AS rule, c AS detail
  FROM (SELECT user_id, unnest([CASE WHEN user_id IS NULL THEN 'user_id' END, CASE WHEN age IS NULL THEN 'age' END,
                                CASE WHEN gender IS NULL THEN 'gender' END, CASE WHEN diet_type IS NULL THEN 'diet_type' END,
                                CASE WHEN location_lat IS NULL THEN 'location_lat' END,
                                CASE WHEN location_lon IS NULL THEN 'location_lon' END]) AS c FROM shoppers) WHERE c IS NOT NULL
  UNION ALL SELECT 'shoppers', user_id, 'enum', 'gender' FROM shoppers
    WHERE lower(trim(gender)) NOT IN ('male', 'female', 'other')
  UNION ALL SELECT 'shoppers', user_id, 'enum', 'diet_type' FROM shoppers
    WHERE CASE WHEN lower(trim(diet_type)) = 'eggs' THEN 'eggitarian' ELSE lower(trim(diet_type)) END
          NOT IN ('vegan', 'vegetarian', 'eggitarian', 'non-vegetarian')
  UNION ALL SELECT 'shoppers', user_id, 'age_range', 'age' FROM shoppers WHERE age < 18 OR age > 100
  UNION ALL SELECT 'shoppers', user_id, 'duplicate_key', 'user_id' FROM shoppers WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'products', product_id, 'not_null', c
  FROM (SELECT product_id, unnest([CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN name IS NULL THEN 'name' END,
                                   CASE WHEN category IS NULL THEN 'category' END, CASE WHEN brand IS NULL THEN 'brand' END,
                                   CASE WHEN diet_type IS NULL THEN 'diet_type' END,
                                   CASE WHEN shelf_life_days IS NULL THEN 'shelf_life_days' END,
                                   CASE WHEN packaging_date IS NULL THEN 'packaging_date' END,
                                   CASE WHEN expiry_date IS NULL THEN 'expiry_date' END,
                                   CASE WHEN weight_grams IS NULL THEN 'weight_grams' END,
                                   CASE WHEN price_mrp IS NULL THEN 'price_mrp' END,
                                   CASE WHEN cost_price IS NULL THEN 'cost_price' END,
                                   CASE WHEN initial_inventory_quantity IS NULL THEN 'initial_inventory_quantity' END,
                                   CASE WHEN total_cost IS NULL THEN 'total_cost' END,
                                   CASE WHEN store_location_lat IS NULL THEN 'store_location_lat' END,
                                   CASE WHEN store_location_lon IS NULL THEN 'store_location_lon' END]) AS c FROM products)
  WHERE c IS NOT NULL
  UNION ALL SELECT 'products', product_id, 'enum', 'diet_type' FROM products
    WHERE CASE WHEN lower(trim(diet_type)) = 'eggs' THEN 'eggitarian' ELSE lower(trim(diet_type)) END
          NOT IN ('vegan', 'vegetarian', 'eggitarian', 'non-vegetarian')
  UNION ALL SELECT 'products', product_id, 'enum', 'category' FROM products
    WHERE category NOT IN ('Dairy', 'Vegetables', 'Fruits', 'Meat', 'Grains', 'Snacks', 'Beverages', 'Biscuits',
                           'Sauces', 'Spreads', 'Cheese')
  UNION ALL SELECT 'products', product_id, 'cost_range', 'cost_price' FROM products
    WHERE NOT (cost_price > 0 AND cost_price < price_mrp)
  UNION ALL SELECT 'products', product_id, 'discount_range', 'current_discount_percent' FROM products
    WHERE current_discount_percent < 0 OR current_discount_percent >= 100
  UNION ALL SELECT 'products', product_id, 'stock_negative', 'inventory_quantity' FROM products WHERE inventory_quantity < 0
  UNION ALL SELECT 'products', product_id, 'expiry_order', 'expiry_date' FROM products WHERE expiry_date <= packaging_date
  UNION ALL SELECT 'products', product_id, 'duplicate_key', 'product_id' FROM products WHERE product_id IS NOT NULL
    GROUP BY product_id HAVING COUNT(*) > 1
  UNION ALL
  SELECT 'purchases', CAST(transaction_id AS VARCHAR), 'not_null', c
  FROM (SELECT transaction_id, unnest([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                                       CASE WHEN user_id IS NULL THEN 'user_id' END,
                                       CASE WHEN product_id IS NULL THEN 'product_id' END,
                                       CASE WHEN purchase_date IS NULL THEN 'purchase_date' END,
                                       CASE WHEN quantity IS NULL THEN 'quantity' END,
                                       CASE WHEN price_paid_per_unit IS NULL THEN 'price_paid_per_unit' END,
                                       CASE WHEN total_price_paid IS NULL THEN 'total_price_paid' END,
                                       CASE WHEN product_diet_type IS NULL THEN 'product_diet_type' END,
                                       CASE WHEN user_diet_type IS NULL THEN 'user_diet_type' END,
                                       CASE WHEN days_to_expiry_at_purchase IS NULL THEN 'days_to_expiry_at_purchase' END]) AS c
        FROM purchases) WHERE c IS NOT NULL
  UNION ALL SELECT 'purchases', CAST(transaction_id AS VARCHAR), 'quantity_positive', 'quantity' FROM purchases WHERE quantity < 1
  UNION ALL SELECT 'purchases', CAST(transaction_id AS VARCHAR), 'price_positive', 'price_paid_per_unit' FROM purchases
    WHERE price_paid_per_unit <= 0
  UNION ALL SELECT 'purchases', CAST(transaction_id AS VARCHAR), 'price_positive', 'total_price_paid' FROM purchases
    WHERE total_price_paid <= 0
  UNION ALL SELECT 'purchases', CAST(transaction_id AS VARCHAR), 'discount_range', 'discount_percent' FROM purchases
    WHERE discount_percent < 0 OR discount_percent >= 100
  UNION ALL SELECT 'purchases', CAST(transaction_id AS VARCHAR), 'duplicate_key', 'transaction_id' FROM purchases
    WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
  UNION ALL SELECT 'purchases', CAST(transaction_id AS VARCHAR), 'unknown_product', 'product_id' FROM purchases
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'purchases', CAST(transaction_id AS VARCHAR), 'unknown_user', 'user_id' FROM purchases
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shoppers WHERE user_id IS NOT NULL)
)
SELECT DISTINCT table_name, row_key, rule, detail FROM v
