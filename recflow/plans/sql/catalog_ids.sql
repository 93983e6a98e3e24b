-- Distinct non-null catalog id texts.
SELECT DISTINCT NULLIF(movieId, '') AS movie_id FROM movies WHERE NULLIF(movieId, '') IS NOT NULL
