SELECT f.format, p.product_id, p.name, p.category, p.diet_type, p.allergens, p.expiry_date, p.price_mrp, p.cost_price,
       p.inventory_quantity, p.updated_at
FROM products p, (VALUES ('csv'), ('json')) f(format)
