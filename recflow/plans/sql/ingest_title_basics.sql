-- The title basics file read back: the null marker is null.
SELECT NULLIF(tconst, '\N') AS tconst, NULLIF(titleType, '\N') AS titleType, NULLIF(primaryTitle, '\N') AS primaryTitle,
       NULLIF(originalTitle, '\N') AS originalTitle, NULLIF(isAdult, '\N') AS isAdult, NULLIF(startYear, '\N') AS startYear,
       NULLIF(endYear, '\N') AS endYear, NULLIF(runtimeMinutes, '\N') AS runtimeMinutes, NULLIF(genres, '\N') AS genres
FROM title_basics
