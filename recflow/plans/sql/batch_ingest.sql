-- Rows of the three published tables.
SELECT 'ratings' AS "table", COUNT(*) AS rows FROM ratings
UNION ALL SELECT 'movies', COUNT(*) FROM movies
UNION ALL SELECT 'imdb', COUNT(*) FROM title_basics
