WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT
        asked.vec_id AS query_id,
        held.vec_id,
        CAST(list_inner_product(asked.vector, held.vector) AS BIGINT) AS score
    FROM vectors AS asked
    JOIN vectors AS held ON held.vec_id <> asked.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
