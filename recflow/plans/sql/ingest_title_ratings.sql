-- The title ratings file read back: the null marker is null.
SELECT NULLIF(tconst, '\N') AS tconst, NULLIF(averageRating, '\N') AS averageRating, NULLIF(numVotes, '\N') AS numVotes
FROM title_ratings
