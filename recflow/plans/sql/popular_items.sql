-- Ten movies with the best single-user score.
WITH all_scores AS (
    SELECT CAST(u.id AS INTEGER) AS user_id, CAST(i.id AS INTEGER) AS movie_id, CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS rating
    FROM user_factors u, item_factors i
), pop AS (
    SELECT CAST(i.id AS INTEGER) AS movie_id, COALESCE(MAX(a.rating), CAST(0 AS FLOAT)) AS popularity_score
    FROM item_factors i LEFT JOIN all_scores a ON a.movie_id = i.id GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC, movie_id) AS INTEGER) AS rank, movie_id, popularity_score
FROM pop ORDER BY popularity_score DESC, movie_id LIMIT 10
