SELECT product_id, (expiry_date - DATE '2025-07-16')::INT AS days_until_expiry,
       (DATE '2025-07-16' - expiry_date)::INT AS days_past_expiry,
       (expiry_date - packaging_date)::INT AS total_shelf_life,
       CASE WHEN expiry_date - packaging_date = 0 THEN NULL
            ELSE 100e0 * (expiry_date - DATE '2025-07-16') / (expiry_date - packaging_date) END AS shelf_life_remaining_pct
FROM products
