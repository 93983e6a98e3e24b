-- The view table's text columns (the table exists, so no fallback).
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
)
SELECT user_id, movie_id, watch_time FROM views
