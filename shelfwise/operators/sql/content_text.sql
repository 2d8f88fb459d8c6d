-- uses: content_frame
SELECT product_id, price_band, text FROM described
