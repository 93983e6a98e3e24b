-- Each popular-movies request with the top movies by best single-user score.
WITH all_scores AS (
    SELECT CAST(u.id AS INTEGER) AS user_id, CAST(i.id AS INTEGER) AS movie_id, CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS rating
    FROM user_factors u, item_factors i
), pop AS (
    SELECT CAST(i.id AS INTEGER) AS movie_id, COALESCE(MAX(a.rating), CAST(0 AS FLOAT)) AS popularity_score
    FROM item_factors i LEFT JOIN all_scores a ON a.movie_id = i.id GROUP BY 1
), ranked AS (
    SELECT movie_id, popularity_score, row_number() OVER (ORDER BY popularity_score DESC, movie_id) AS rank FROM pop
), lookup AS (
    SELECT CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS movie_id, MAX(NULLIF(title, '')) AS title
    FROM movies
    GROUP BY 1
    HAVING movie_id IS NOT NULL
)
SELECT q.request_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, COALESCE(l.title, 'Movie ' || r.movie_id) AS title,
       round(CAST(r.popularity_score AS DOUBLE), 2) AS popularity_score
FROM requests q JOIN ranked r ON r.rank <= q.top_n
LEFT JOIN lookup l ON l.movie_id = r.movie_id
WHERE q.action = 'popular_movies'
