-- Each clean user's ten earliest views.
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
    SELECT CASE WHEN regexp_full_match(trim(user_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(user_id, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(user_id, ' ') AS INTEGER) END AS uid, movie_id, watch_time, kafka_timestamp, CASE WHEN regexp_full_match(watch_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(watch_time, '(Z|[+-]\d{2}:\d{2})$') THEN watch_time ELSE watch_time || 'Z' END AS TIMESTAMPTZ) END AS event_time FROM views
), ranked AS (
    SELECT uid AS user_id,
           CAST(row_number() OVER (PARTITION BY uid ORDER BY event_time NULLS LAST, watch_time NULLS LAST,
                                   movie_id NULLS LAST, kafka_timestamp NULLS LAST) AS INTEGER) AS rank,
           movie_id, watch_time, event_time
    FROM timed WHERE uid IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
