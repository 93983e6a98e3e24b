-- Titled, rounded recommendations for the five most active users.
WITH raw AS (
    SELECT try(decode(value)) AS v, "timestamp" AS kafka_timestamp
    FROM messages
    WHERE topic = 'movie-stream'
), obj AS (
    SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v, kafka_timestamp FROM raw
), views AS (
    SELECT json_extract_string(v, '$.user_id') AS user_id,
           json_extract_string(v, '$.movie_id') AS movie_id,
           json_extract_string(v, '$.watch_time') AS watch_time,
           kafka_timestamp
    FROM obj
), ids AS (
    SELECT CASE WHEN regexp_full_match(trim(user_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(user_id, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(user_id, ' ') AS INTEGER) END AS uid, CASE WHEN regexp_full_match(trim(movie_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movie_id, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movie_id, ' ') AS INTEGER) END AS mid FROM views
), matrix AS (
    SELECT uid AS user_id, mid AS movie_id, COUNT(*) AS n
    FROM ids
    WHERE uid IS NOT NULL AND mid IS NOT NULL
    GROUP BY uid, mid
), clean AS (
    SELECT user_id, movie_id, CAST(n AS FLOAT) AS watch_count FROM matrix
), act AS (
    SELECT user_id, SUM(CAST(watch_count AS DOUBLE)) AS total_watches FROM clean GROUP BY 1
    ORDER BY total_watches DESC, user_id LIMIT 5
), all_scores AS (
    SELECT CAST(u.id AS INTEGER) AS user_id, CAST(i.id AS INTEGER) AS movie_id, CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS rating
    FROM user_factors u, item_factors i
), ranked AS (
    SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS INTEGER) AS rank,
           movie_id, rating
    FROM all_scores WHERE user_id IN (SELECT user_id FROM act)
), recs AS (SELECT * FROM ranked WHERE rank <= 5), lookup AS (
    SELECT CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS movie_id, MAX(NULLIF(title, '')) AS title
    FROM movies
    GROUP BY 1
    HAVING movie_id IS NOT NULL
)
SELECT r.user_id, r.rank, r.movie_id, COALESCE(l.title, '❓ Unknown Title') AS title,
       round(CAST(r.rating AS DOUBLE), 2) AS predicted_rating
FROM recs r LEFT JOIN lookup l USING (movie_id)
