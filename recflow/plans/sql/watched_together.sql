-- For every movie, the ten movies that its viewers also watched, by the share of common viewers.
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
    SELECT user_id, movie_id, n FROM matrix
), lookup AS (
    SELECT CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS movie_id, MAX(NULLIF(title, '')) AS title
    FROM movies
    GROUP BY 1
    HAVING movie_id IS NOT NULL
), viewers AS (
    SELECT movie_id, COUNT(*) AS viewers FROM clean GROUP BY 1
), common AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, COUNT(*) AS users
    FROM clean a JOIN clean b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2
), judged AS (
    SELECT movie_id, other_movie_id, users, CAST(users AS DOUBLE) / (v.viewers + o.viewers - users) AS similarity
    FROM common JOIN viewers v USING (movie_id) JOIN viewers o ON o.movie_id = other_movie_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id) AS INTEGER) AS rank
    FROM judged
)
SELECT r.movie_id, rank, other_movie_id, COALESCE(l.title, 'Movie ' || other_movie_id) AS title, users, similarity
FROM ranked r LEFT JOIN lookup l ON l.movie_id = other_movie_id
WHERE rank <= 10
