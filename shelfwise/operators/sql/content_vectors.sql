-- uses: content_frame
SELECT product_id, feature, value FROM vectors
