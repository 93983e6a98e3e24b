-- Ten most viewed movies per UTC day of event time.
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
    SELECT CASE WHEN regexp_full_match(trim(movie_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movie_id, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movie_id, ' ') AS INTEGER) END AS mid, CASE WHEN regexp_full_match(watch_time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(watch_time, '(Z|[+-]\d{2}:\d{2})$') THEN watch_time ELSE watch_time || 'Z' END AS TIMESTAMPTZ) END AS event_time FROM views
), counted AS (
    SELECT date_trunc('day', timezone('UTC', event_time)) AS period_start, mid AS movie_id, COUNT(*) AS views
    FROM timed WHERE mid IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT period_start, CAST(row_number() OVER (PARTITION BY period_start ORDER BY views DESC, movie_id) AS INTEGER) AS rank,
           movie_id, views
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 10
