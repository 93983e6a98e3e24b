-- One title per clean catalog id.
WITH lookup AS (
    SELECT CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS movie_id, MAX(NULLIF(title, '')) AS title
    FROM movies
    GROUP BY 1
    HAVING movie_id IS NOT NULL
)
SELECT movie_id, title FROM lookup
