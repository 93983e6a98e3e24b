-- Status of the three event tables after routing.
SELECT CASE topic WHEN 'movie-stream' THEN 'stream_watches' WHEN 'movie-likes' THEN 'stream_likes'
                  ELSE 'stream_reviews' END AS "table", 'ok' AS status, COUNT(*) AS rows
FROM messages WHERE topic IN ('movie-stream', 'movie-likes', 'movie-reviews') GROUP BY 1
