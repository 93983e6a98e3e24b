-- Ten best users for every movie.
WITH all_scores AS (
    SELECT CAST(u.id AS INTEGER) AS user_id, CAST(i.id AS INTEGER) AS movie_id, CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS rating
    FROM user_factors u, item_factors i
), ranked AS (
    SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY rating DESC, user_id) AS INTEGER) AS rank,
           user_id, rating
    FROM all_scores
)
SELECT * FROM ranked WHERE rank <= 10
