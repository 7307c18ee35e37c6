-- uses: unit_vectors
WITH usable AS MATERIALIZED (
    FROM unit_vectors WHERE source = 'embeddings' AND len(unit_vector) = 64
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, neighbor_id))::INTEGER AS rank,
    neighbor_id, score
FROM (
    SELECT q.vector_id AS query_id, n.vector_id AS neighbor_id,
        round(list_inner_product(q.unit_vector, n.unit_vector), 9) AS score
    FROM usable q JOIN usable n ON q.vector_id <> n.vector_id
)
QUALIFY rank <= 10
