-- Per topic: messages, routed flag, unreadable values, bad ids and bad times.
-- A value that is not valid UTF-8 is read with its stray bytes replaced.
WITH raw AS (
    SELECT topic,
           CASE WHEN value IS NULL THEN NULL
                ELSE COALESCE(try(decode(value)),
                              regexp_replace(replace(replace(CAST(value AS VARCHAR), '\x22', '"'), '\x5C', '\'),
                                             '\\x[0-9A-F][0-9A-F]', '?', 'g')) END AS v
    FROM messages
), obj AS (
    SELECT topic, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM raw
), fields AS (
    SELECT topic, o,
           json_extract_string(o, '$.user_id') AS user_id,
           json_extract_string(o, '$.movie_id') AS movie_id,
           json_extract_string(o, CASE topic WHEN 'movie-stream' THEN '$.watch_time'
                                             WHEN 'movie-likes' THEN '$.liked_at'
                                             ELSE '$.reviewed_at' END) AS t
    FROM obj
), flags AS (
    SELECT topic, o IS NULL AS unreadable,
           NOT COALESCE(regexp_full_match(trim(user_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(user_id, ' ') AS BIGINT) <= 2147483647, false) AS bad_user,
           NOT COALESCE(regexp_full_match(trim(movie_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movie_id, ' ') AS BIGINT) <= 2147483647, false) AS bad_movie,
           NOT COALESCE(regexp_full_match(t, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?'), false) AS bad_time
    FROM fields
)
SELECT topic, COUNT(*) AS messages,
       topic IN ('movie-stream', 'movie-likes', 'movie-reviews') AS routed,
       COUNT(*) FILTER (WHERE unreadable) AS unreadable,
       CASE WHEN topic IN ('movie-stream', 'movie-likes', 'movie-reviews') THEN COUNT(*) FILTER (WHERE bad_user) END AS bad_user_id,
       CASE WHEN topic IN ('movie-stream', 'movie-likes', 'movie-reviews') THEN COUNT(*) FILTER (WHERE bad_movie) END AS bad_movie_id,
       CASE WHEN topic IN ('movie-stream', 'movie-likes', 'movie-reviews') THEN COUNT(*) FILTER (WHERE bad_time) END AS bad_time
FROM flags GROUP BY topic
