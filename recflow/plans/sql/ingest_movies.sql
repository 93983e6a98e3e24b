-- The catalog file read back: empty fields are null.
SELECT NULLIF(movieId, '') AS movieId, NULLIF(title, '') AS title, NULLIF(genres, '') AS genres FROM movies
