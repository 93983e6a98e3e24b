-- Catalog row count, columns, missing titles and duplicate ids.
WITH m AS (SELECT NULLIF(movieId, '') AS movieId, NULLIF(title, '') AS title FROM movies)
SELECT COUNT(*) AS records, 'movieId,title,genres' AS column_list,
       COUNT(*) FILTER (WHERE title IS NULL) AS missing_titles,
       COUNT(*) - COUNT(DISTINCT COALESCE(movieId, chr(0) || 'null')) AS duplicate_ids
FROM m
