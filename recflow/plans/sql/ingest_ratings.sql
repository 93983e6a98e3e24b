-- The rating file read back: empty fields are null.
SELECT NULLIF(userId, '') AS userId, NULLIF(movieId, '') AS movieId, NULLIF(rating, '') AS rating,
       NULLIF("timestamp", '') AS "timestamp"
FROM ratings
