-- uses: product_frame
, rows AS (SELECT product_id, name, category, d AS days_until_expiry, disc AS current_discount_percent
           FROM scored WHERE d > 0),
total AS (SELECT COUNT(*)::BIGINT AS total_items, ceil(COUNT(*) / 20e0)::BIGINT AS total_pages FROM rows)
SELECT r.*, t.total_items, t.total_pages, 1 < t.total_pages AS has_next, false AS has_previous
FROM (SELECT * FROM rows ORDER BY product_id LIMIT 20) r CROSS JOIN total t
