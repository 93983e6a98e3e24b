-- Latest valid rating per clean (user, movie) pair, with the count of valid lines.
WITH typed AS (
    SELECT CASE WHEN regexp_full_match(trim(userId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(userId, ' ') AS BIGINT) <= 2147483647
                THEN TRY_CAST(trim(userId, ' ') AS INTEGER) END AS uid,
           CASE WHEN regexp_full_match(trim(movieId, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movieId, ' ') AS BIGINT) <= 2147483647
                THEN TRY_CAST(trim(movieId, ' ') AS INTEGER) END AS mid,
           CASE WHEN regexp_full_match(trim(rating, ' '), '[0-5](\.[05])?') AND TRY_CAST(trim(rating, ' ') AS DOUBLE) BETWEEN 0.5 AND 5.0
                THEN TRY_CAST(trim(rating, ' ') AS DOUBLE) END AS stars,
           CASE WHEN regexp_full_match(trim("timestamp", ' '), '[0-9]{1,10}')
                THEN to_timestamp(TRY_CAST(trim("timestamp", ' ') AS BIGINT)) END AS rated_at
    FROM ratings
), valid AS (
    SELECT * FROM typed WHERE uid IS NOT NULL AND mid IS NOT NULL AND stars IS NOT NULL
), ranked AS (
    SELECT uid, mid, stars, rated_at,
           row_number() OVER (PARTITION BY uid, mid ORDER BY rated_at DESC NULLS LAST, stars DESC) AS rn,
           COUNT(*) OVER (PARTITION BY uid, mid) AS n
    FROM valid
)
SELECT uid AS user_id, mid AS movie_id, stars AS rating, rated_at, n AS ratings FROM ranked WHERE rn = 1
