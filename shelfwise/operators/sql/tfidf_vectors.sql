-- uses: content_frame
SELECT product_id, term, weight FROM weights
