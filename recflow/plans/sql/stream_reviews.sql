-- Routed review rows with parsed event time.
-- A value that is not valid UTF-8 is read with each stray byte replaced by U+FFFD.
WITH raw AS (
    SELECT CASE WHEN value IS NULL THEN NULL
                ELSE COALESCE(try(decode(value)),
                              regexp_replace(replace(replace(CAST(value AS VARCHAR), '\x22', '"'), '\x5C', '\'),
                                             '\\x[0-9A-F][0-9A-F]', '�', 'g')) END AS v,
           "timestamp" AS kafka_timestamp
    FROM messages
    WHERE topic = 'movie-reviews'
), obj AS (
    SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v, kafka_timestamp FROM raw
), reviews AS (
    SELECT json_extract_string(v, '$.user_id') AS user_id,
           json_extract_string(v, '$.movie_id') AS movie_id,
           json_extract_string(v, '$.text') AS text,
           json_extract_string(v, '$.reviewed_at') AS reviewed_at,
           kafka_timestamp
    FROM obj
)
SELECT user_id, movie_id, text, reviewed_at, kafka_timestamp, CASE WHEN regexp_full_match(reviewed_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
                 THEN TRY_CAST(CASE WHEN regexp_matches(reviewed_at, '(Z|[+-]\d{2}:\d{2})$') THEN reviewed_at ELSE reviewed_at || 'Z' END AS TIMESTAMPTZ) END AS event_time FROM reviews
