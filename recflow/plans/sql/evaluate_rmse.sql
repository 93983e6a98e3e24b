-- Held-out RMSE of the model scores against watch counts.
WITH raw AS (
    SELECT try(decode(value)) AS v, "timestamp" AS kafka_timestamp
    FROM messages
    WHERE topic = 'movie-stream'
), obj AS (
    SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v, kafka_timestamp FROM raw
), views AS (
    SELECT json_extract_string(v, '$.user_id') AS user_id,
           json_extract_string(v, '$.movie_id') AS movie_id,
           json_extract_string(v, '$.watch_time') AS watch_time,
           kafka_timestamp
    FROM obj
), ids AS (
    SELECT CASE WHEN regexp_full_match(trim(user_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(user_id, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(user_id, ' ') AS INTEGER) END AS uid, CASE WHEN regexp_full_match(trim(movie_id, ' '), '[0-9]{1,10}') AND TRY_CAST(trim(movie_id, ' ') AS BIGINT) <= 2147483647 THEN TRY_CAST(trim(movie_id, ' ') AS INTEGER) END AS mid FROM views
), matrix AS (
    SELECT uid AS user_id, mid AS movie_id, COUNT(*) AS n
    FROM ids
    WHERE uid IS NOT NULL AND mid IS NOT NULL
    GROUP BY uid, mid
), clean AS (
    SELECT user_id, movie_id, CAST(n AS FLOAT) AS watch_count FROM matrix
), split AS (
    SELECT *, CASE WHEN ('0x' || substr(md5('42:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 100 >= 80
                   THEN 'test' ELSE 'train' END AS split
    FROM clean
), scored AS (
    SELECT s.watch_count, CASE WHEN u.id IS NOT NULL AND i.id IS NOT NULL THEN CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) END AS prediction
    FROM split s LEFT JOIN user_factors u ON u.id = s.user_id LEFT JOIN item_factors i ON i.id = s.movie_id
    WHERE s.split = 'test'
)
SELECT COUNT(*) AS test_pairs, COUNT(prediction) AS scored_pairs,
       sqrt(AVG(power(CAST(prediction AS DOUBLE) - CAST(watch_count AS DOUBLE), 2))) AS rmse
FROM scored
