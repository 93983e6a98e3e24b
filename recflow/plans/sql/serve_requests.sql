-- The whole request log answered in one shape: the union of the four dashboard answers.
SELECT request_id, 'recommend_movies' AS action, rank, CAST(movie_id AS BIGINT) AS movie_id, user_id,
       CAST(NULL AS BIGINT) AS other_user_id, title, predicted_rating AS score
FROM (
        WITH all_scores AS (
            SELECT CAST(u.id AS INTEGER) AS user_id, CAST(i.id AS INTEGER) AS movie_id, CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS rating
            FROM user_factors u, item_factors i
        ), ranked AS (
            SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS rank, movie_id, rating
            FROM all_scores
        ), lookup AS (
            SELECT CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS movie_id, MAX(NULLIF(title, '')) AS title
            FROM movies
            GROUP BY 1
            HAVING movie_id IS NOT NULL
        )
        SELECT q.request_id, q.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id,
               COALESCE(l.title, '❓ Unknown Title') AS title, round(CAST(r.rating AS DOUBLE), 2) AS predicted_rating
        FROM requests q JOIN ranked r ON r.user_id = q.user_id AND r.rank <= q.top_n
        LEFT JOIN lookup l ON l.movie_id = r.movie_id
        WHERE q.action = 'recommend_movies'
)
UNION ALL
SELECT request_id, 'recommend_users', rank, movie_id, CAST(user_id AS BIGINT), CAST(NULL AS BIGINT), title,
       predicted_rating
FROM (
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
)
UNION ALL
SELECT request_id, 'popular_movies', rank, CAST(movie_id AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), title,
       popularity_score
FROM (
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
)
UNION ALL
SELECT request_id, 'similar_users', rank, CAST(NULL AS BIGINT), user_id, similar_user_id, CAST(NULL AS VARCHAR),
       round(similarity, 2)
FROM (
        WITH nz AS (
            SELECT id, CAST(features AS DOUBLE[]) AS f FROM user_factors
            WHERE list_dot_product(CAST(features AS DOUBLE[]), CAST(features AS DOUBLE[])) > 0
        ), asked AS (
            SELECT DISTINCT user_id FROM requests WHERE action = 'similar_users' AND user_id IS NOT NULL
        ), sims AS (
            SELECT a.user_id, n.id AS similar_user_id,
                   list_dot_product(q.f, n.f) / (sqrt(list_dot_product(q.f, q.f)) * sqrt(list_dot_product(n.f, n.f))) AS similarity
            FROM asked a JOIN nz q ON q.id = a.user_id JOIN nz n ON n.id <> q.id
        ), ranked AS (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, similar_user_id) AS rank FROM sims
        )
        SELECT q.request_id, q.user_id, CAST(r.rank AS INTEGER) AS rank, r.similar_user_id, r.similarity
        FROM requests q JOIN ranked r ON r.user_id = q.user_id AND r.rank <= q.top_n
        WHERE q.action = 'similar_users'
)
