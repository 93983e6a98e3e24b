-- Five nearest users by cosine of factors for every user with a non-zero vector.
WITH nz AS (
    SELECT id, CAST(features AS DOUBLE[]) AS f FROM user_factors
    WHERE list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[])) > 0
), sims AS (
    SELECT a.id AS user_id, b.id AS similar_user_id,
           list_dot_product(a.f, b.f) / (sqrt(list_dot_product(a.f, a.f)) * sqrt(list_dot_product(b.f, b.f))) AS similarity
    FROM nz a JOIN nz b ON a.id <> b.id
), ranked AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, similar_user_id) AS INTEGER) AS rank,
           similar_user_id, similarity
    FROM sims
)
SELECT * FROM ranked WHERE rank <= 5
