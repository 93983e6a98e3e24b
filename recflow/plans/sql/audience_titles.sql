-- Each recommend-users request with the movie's title and its best users.
WITH all_scores AS (
    SELECT CAST(u.id AS INTEGER) AS user_id, CAST(i.id AS INTEGER) AS movie_id, CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS rating
    FROM user_factors u, item_factors i
), ranked AS (
    SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY rating DESC, user_id) AS rank, user_id, rating
    FROM all_scores
), lookup AS (
    SELECT CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS movie_id, MAX(NULLIF(title, '')) AS title
    FROM movies
    GROUP BY 1
    HAVING movie_id IS NOT NULL
)
SELECT q.request_id, q.movie_id, COALESCE(l.title, 'Movie ' || q.movie_id) AS title, CAST(r.rank AS INTEGER) AS rank,
       r.user_id, round(CAST(r.rating AS DOUBLE), 2) AS predicted_rating
FROM requests q JOIN ranked r ON r.movie_id = q.movie_id AND r.rank <= q.top_n
LEFT JOIN lookup l ON l.movie_id = q.movie_id
WHERE q.action = 'recommend_users'
