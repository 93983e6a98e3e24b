-- Every title with its average rating.
SELECT b.tconst, NULLIF(b.primaryTitle, '\N') AS primaryTitle, NULLIF(b.startYear, '\N') AS startYear,
       NULLIF(b.genres, '\N') AS genres, NULLIF(r.averageRating, '\N') AS averageRating
FROM title_basics b LEFT JOIN title_ratings r ON b.tconst = r.tconst
