-- uses: product_frame, content_frame
, scored_neighbours AS (
  SELECT n.p AS seed_id, n.q AS product_id, n.similarity, n.similarity * (1e0 + s.urgency_score) AS score
  FROM neighbours n JOIN scored s ON s.product_id = n.q
)
SELECT seed_id, row_number() OVER (PARTITION BY seed_id ORDER BY round(score, 9) DESC, product_id)::INT AS rank,
       product_id, similarity, score
FROM scored_neighbours
