SELECT transaction_id, user_id, product_id, purchase_date, quantity, total_price_paid
FROM purchases
WHERE product_id IN (SELECT product_id FROM products WHERE expiry_date - DATE '2025-07-16' >= 0)
