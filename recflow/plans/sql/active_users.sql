-- Five users with most views.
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
)
SELECT CAST(row_number() OVER (ORDER BY total_watches DESC, user_id) AS INTEGER) AS rank, user_id, total_watches
FROM act ORDER BY total_watches DESC, user_id LIMIT 5
