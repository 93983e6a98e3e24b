"""Catalog movies linked to the title files, against plain Python."""

import re

from recflow.operators.catalog import link_titles
from recflow.plans import data, reports

BASICS = "tconst string, primaryTitle string, startYear string"
RATINGS = "tconst string, averageRating string, numVotes string"


def plain_name(text):
    text = re.sub(" +", " ", text.strip(" "))
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    return re.sub(r"(?s)\A(.*), (the|an|a)\Z", r"\2 \1", text)


def plain_links(lookup, basics, ratings):
    rated = {t: (a, int(v) if re.fullmatch("[0-9]{1,18}", v or "") else None) for t, a, v in ratings}
    entries = {}
    for tconst, title, year in basics:
        if title is not None:
            entries.setdefault((plain_name(title), year), []).append(tconst)
    out = []
    for movie, title in lookup:
        dated = re.fullmatch(r"(?s)(.*)\(([0-9]{4})\)", (title or "").strip(" "))
        found = entries.get((plain_name(dated[1]), dated[2]), []) if dated else []
        best = min(found, key=lambda t: (-(rated.get(t, (0, None))[1] or 0), rated.get(t, (0, None))[1] is None, t), default=None)
        out.append((movie, title, best, *(rated.get(best, (None, None)))))
    return out


def test_every_movie_of_the_catalog(spark, sf001, odd):
    for folder in (sf001, odd):
        lookup = [tuple(r) for r in reports.title_lookup(spark, folder).collect()]
        basics = [tuple(r) for r in data.title_basics(spark, folder).select("tconst", "primaryTitle", "startYear").collect()]
        ratings = [tuple(r) for r in data.title_ratings(spark, folder).select("tconst", "averageRating", "numVotes").collect()]
        got = sorted(map(tuple, reports.link_catalog_titles(spark, folder).collect()))
        assert got == sorted(plain_links(lookup, basics, ratings))
        assert any(r[2] for r in got)


def test_names_years_and_votes(spark):
    movies = [("1", "Harbor, The (1997)"), ("2", "  the  HARBOR (1997) "), ("3", "Harbor (1997)"), ("4", "Été, An (2001)"), ("5", "No year"), ("6", None),
              ("7", "(1999)"), ("8", "Twice (1980) (1981)"), ("9", "Line\nbreak, A (1990)"), ("10", "Digits (１９９０)")]
    basics = [("tt3", "The Harbor", "1997"), ("tt2", "the harbor", "1997"), ("tt1", "Harbor,  The", "1997"), ("tt9", "The Harbor", "1998"), ("tt4", "an Été", "2001"), ("tt5", "An ÉTÉ", "2001"),
              ("tt6", "", "1999"), ("tt7", "Twice (1980)", "1981"), ("tt8", "A line\nbreak", "1990"), ("tt10", None, "1999"), ("tt11", "No year", None)]
    ratings = [("tt3", "7.1", "12"), ("tt2", None, "12"), ("tt1", "9.9", "1e9"), ("tt4", "5.0", "0"), ("ttx", "1.0", "5")]
    got = {r.movie_id: tuple(r)[2:] for r in link_titles(spark.createDataFrame(movies, "movieId string, title string"), spark.createDataFrame(basics, BASICS), spark.createDataFrame(ratings, RATINGS)).collect()}
    none = (None, None, None)
    assert got == {1: ("tt2", None, 12), 2: ("tt2", None, 12), 3: none, 4: ("tt4", "5.0", 0), 5: none, 6: none, 7: ("tt6", None, None), 8: ("tt7", None, None), 9: ("tt8", None, None), 10: none}
