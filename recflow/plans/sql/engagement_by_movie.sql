-- Views, likes and reviews per clean movie id, with titles.
-- A value that is not valid UTF-8 is read with its stray bytes replaced.
WITH raw AS (
    SELECT topic,
           COALESCE(try(decode(value)),
                    regexp_replace(replace(replace(CAST(value AS VARCHAR), '\x22', '"'), '\x5C', '\'),
                                   '\\x[0-9A-F][0-9A-F]', '?', 'g')) AS v
    FROM messages
    WHERE topic IN ('movie-stream', 'movie-likes', 'movie-reviews')
), ev AS (
    SELECT topic, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN json_extract_string(v, '$.movie_id') END AS movie_id
    FROM raw
), counted AS (
    SELECT CASE WHEN regexp_full_match(trim(movie_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movie_id, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movie_id, ' ') AS INTEGER) END AS mid,
           COUNT(*) FILTER (WHERE topic = 'movie-stream') AS views,
           COUNT(*) FILTER (WHERE topic = 'movie-likes') AS likes,
           COUNT(*) FILTER (WHERE topic = 'movie-reviews') AS reviews
    FROM ev GROUP BY 1 HAVING mid IS NOT NULL
), lookup AS (
    SELECT CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS movie_id, MAX(NULLIF(title, '')) AS title
    FROM movies
    GROUP BY 1
    HAVING movie_id IS NOT NULL
)
SELECT c.mid AS movie_id, COALESCE(l.title, 'Movie ' || c.mid) AS title, views, likes, reviews
FROM counted c LEFT JOIN lookup l ON l.movie_id = c.mid
