-- Ten best movies for every user.
WITH all_scores AS (
    SELECT CAST(u.id AS INTEGER) AS user_id, CAST(i.id AS INTEGER) AS movie_id, CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS rating
    FROM user_factors u, item_factors i
), ranked AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS INTEGER) AS rank,
           movie_id, rating
    FROM all_scores
)
SELECT * FROM ranked WHERE rank <= 10
