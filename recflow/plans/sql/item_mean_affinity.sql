-- Ten movies with the highest mean score over their ten best users.
WITH all_scores AS (
    SELECT CAST(u.id AS INTEGER) AS user_id, CAST(i.id AS INTEGER) AS movie_id, CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS rating
    FROM user_factors u, item_factors i
), ranked AS (
    SELECT movie_id, rating, row_number() OVER (PARTITION BY movie_id ORDER BY rating DESC, user_id) AS rank
    FROM all_scores
), means AS (
    SELECT CAST(i.id AS INTEGER) AS movie_id, AVG(CAST(r.rating AS DOUBLE)) AS mean_score
    FROM item_factors i LEFT JOIN ranked r ON r.movie_id = i.id AND r.rank <= 10 GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY mean_score DESC NULLS LAST, movie_id) AS INTEGER) AS rank, movie_id, mean_score
FROM means ORDER BY mean_score DESC NULLS LAST, movie_id LIMIT 10
