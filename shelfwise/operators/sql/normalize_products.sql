SELECT product_id, name, brand, category,
       CASE WHEN diet_type IS NULL THEN 'unknown' WHEN lower(trim(diet_type)) = 'eggs' THEN 'eggitarian'
            ELSE lower(trim(diet_type)) END AS diet_type,
       list_sort(list_distinct(list_filter(list_transform(COALESCE(allergens, []), lambda x: lower(trim(x))),
         lambda x: x IS NOT NULL AND x <> ''))) AS allergens,
       shelf_life_days, weight_grams, packaging_date, expiry_date, (expiry_date - packaging_date)::INT AS total_shelf_life,
       price_mrp, COALESCE(cost_price, round(price_mrp * 0.45, 2))::DECIMAL(10,2) AS cost_price,
       COALESCE(current_discount_percent, 0)::DECIMAL(5,2) AS current_discount_percent,
       COALESCE(inventory_quantity, 200) AS inventory_quantity, initial_inventory_quantity,
       COALESCE(revenue_generated, 0)::DECIMAL(12,2) AS revenue_generated
FROM products WHERE expiry_date IS NOT NULL
