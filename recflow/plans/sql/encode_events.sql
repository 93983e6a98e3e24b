-- The view table published as unkeyed JSON messages on the movie-stream topic.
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
), timed AS (
    SELECT user_id, movie_id, CASE WHEN regexp_full_match(watch_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(watch_time, '(Z|[+-]\d{2}:\d{2})$') THEN watch_time ELSE watch_time || 'Z' END AS TIMESTAMPTZ) END AS event_time FROM views
)
SELECT 'movie-stream' AS topic, CAST(NULL AS BLOB) AS key,
       encode('{' || concat_ws(',',
           CASE WHEN user_id IS NOT NULL THEN '"user_id":' || to_json(user_id) END,
           CASE WHEN movie_id IS NOT NULL THEN '"movie_id":' || to_json(movie_id) END,
           CASE WHEN event_time IS NOT NULL THEN '"watch_time":"' || strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%SZ') || '"' END)
       || '}') AS value
FROM timed
