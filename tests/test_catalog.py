"""Catalog operators on built rows with repeats, junk ids and null titles."""

from pyspark.sql import functions as F

from recflow.operators import catalog as cat

# Made-up catalog rows: repeats, junk ids, null and blank titles.
ROWS = [("42", "B", "x"), ("0042", "A", "y"), ("42", "B", "x"), ("abc", "Junk", None), ("7", None, None),
        ("7.9", "Dec", None), (" 3 ", " Spaced ", "z"), ("5", "", "w"), ("1", None, "g"), ("1", "Z", None)]


def _movies(spark):
    return spark.createDataFrame(ROWS, "movieId string, title string, genres string")


def test_title_lookup(spark):
    got = {r.movie_id: r.title for r in cat.title_lookup(_movies(spark)).collect()}
    assert got == {42: "B", 7: None, 3: " Spaced ", 5: "", 1: "Z"}


def test_audit_counts(spark):
    r = cat.catalog_audit(_movies(spark)).first()
    assert (r.records, r.column_list, r.missing_titles, r.duplicate_ids) == (10, "movieId,title,genres", 2, 2)


def test_ids_are_exact_texts(spark):
    assert sorted(r.movie_id for r in cat.catalog_ids(_movies(spark)).collect()) == sorted(
        {"42", "0042", "abc", "7", "7.9", " 3 ", "5", "1"})


def test_preview_order(spark):
    got = [(r.rank, r.movieId, r.title) for r in cat.catalog_preview(_movies(spark), 4).collect()]
    assert got == [(1, "1", "Z"), (2, "1", None), (3, " 3 ", " Spaced "), (4, "5", "")]


def test_sample_laws(spark):
    movies = _movies(spark)
    cand = [(r.movieId, r.title) for r in movies.where(F.col("movieId").isNotNull() & F.col("title").isNotNull()).collect()]
    a = [tuple(r) for r in cat.catalog_sample(movies, 5, seed=3).collect()]
    b = [tuple(r) for r in cat.catalog_sample(movies, 5, seed=3).collect()]
    assert sorted(a) == sorted(b) and len(a) == 5
    pool = list(cand)
    for row in a:
        pool.remove(row)
    assert len(cat.catalog_sample(movies, 50).collect()) == len(cand)


def test_titles_with_ratings(spark):
    basics = spark.createDataFrame([("tt1", "A", "1999", "Drama"), ("tt2", "B", None, None)],
                                   "tconst string, primaryTitle string, startYear string, genres string")
    ratings = spark.createDataFrame([("tt1", "7.3"), ("tt9", "1.0"), ("TT2", "5.0")], "tconst string, averageRating string")
    got = sorted(tuple(r) for r in cat.titles_with_ratings(basics, ratings).collect())
    assert got == [("tt1", "A", "1999", "Drama", "7.3"), ("tt2", "B", None, None, None)]


def test_attach_titles_fallbacks(spark):
    lookup = cat.title_lookup(_movies(spark))
    res = spark.createDataFrame([(42,), (9000003,), (7,)], "movie_id int")
    a = {r.movie_id: r.title for r in cat.attach_titles(res, lookup).collect()}
    b = {r.movie_id: r.title for r in cat.attach_titles(res, lookup, fallback="unknown").collect()}
    assert a == {42: "B", 9000003: "Movie 9000003", 7: "Movie 7"}
    assert b == {42: "B", 9000003: "❓ Unknown Title", 7: "❓ Unknown Title"}


def test_rating_matrix_keeps_latest_valid(spark):
    from recflow.operators.ratings import rating_matrix
    rows = [("1", "10", "4", "1000000000"), ("1", "010", "2.5", "1100000000"), ("1", "10", "five", "1200000000"),
            ("1", "10", "6", "1300000000"), ("2", "10", "4,5", "1000000000"), ("2", "11", "0.5", None),
            ("2", "11", "1", "-1"), ("abc", "10", "3", "1000000000"), ("3", "12", "3.5", "2021-05-04"),
            ("3", "12", "5", "1000000000"), ("4", "13", None, None)]
    df = spark.createDataFrame(rows, "userId string, movieId string, rating string, timestamp string")
    got = {(r.user_id, r.movie_id): (r.rating, r.ratings) for r in rating_matrix(df).collect()}
    assert got == {(1, 10): (2.5, 2), (2, 11): (1.0, 2), (3, 12): (5.0, 2)}


def test_sample_ignores_partitioning(spark):
    movies = _movies(spark)
    a = sorted(tuple(r) for r in cat.catalog_sample(movies, 4, seed=9).collect())
    b = sorted(tuple(r) for r in cat.catalog_sample(movies.repartition(5), 4, seed=9).collect())
    assert a == b


def test_sample_draws_each_copy_as_often_as_other_rows(spark):
    movies = spark.createDataFrame([("1", "A", "x"), ("1", "A", "x"), ("2", "B", "x")], "movieId string, title string, genres string")
    drawn = [cat.catalog_sample(movies, 1, seed=s).first().title for s in range(60)]
    assert 13 <= drawn.count("B") <= 26


def test_rating_matrix_hashes_its_pairs(spark, capsys):
    from recflow.operators.ratings import rating_matrix
    lines = spark.createDataFrame([("1", "10", "4", "1000000000")], "userId string, movieId string, rating string, timestamp string")
    rating_matrix(lines).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
