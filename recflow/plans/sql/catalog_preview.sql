-- First ten catalog rows by clean id, title, genres, id text.
WITH m AS (SELECT NULLIF(movieId, '') AS movieId, NULLIF(title, '') AS title, NULLIF(genres, '') AS genres FROM movies),
k AS (SELECT *, CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS cid FROM m)
SELECT CAST(row_number() OVER (ORDER BY cid NULLS LAST, title COLLATE "C" NULLS LAST, genres COLLATE "C" NULLS LAST, movieId COLLATE "C" NULLS LAST) AS INTEGER) AS rank,
       movieId, title, genres
FROM k ORDER BY cid NULLS LAST, title COLLATE "C" NULLS LAST, genres COLLATE "C" NULLS LAST, movieId COLLATE "C" NULLS LAST LIMIT 10
