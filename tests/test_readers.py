"""The delimited readers on small files the tests write."""

import os
import tempfile

from recflow.sources import files


def _write(text, encoding="utf-8", name="f"):
    d = tempfile.mkdtemp(prefix="recflow-read-")
    p = os.path.join(d, name)
    with open(p, "w", encoding=encoding) as f:
        f.write(text)
    return p


def test_colon_catalog_keeps_text(spark):
    # Made-up catalog lines with the dirt the reader must keep.
    p = _write("1::Toy Story: Redux, The (1995)::Animation|Comedy\n"
               " 0042 :: Harbor, The (1997) ::Drama\n"
               "7::O'Brien & \"Co\" (2000)::(no genres listed)\n"
               "8::Short\n"
               "9::::Drama\n"
               "9::::Drama\n")
    rows = [tuple(r) for r in files.read_movies(spark, p).collect()]
    assert rows == [("1", "Toy Story: Redux, The (1995)", "Animation|Comedy"),
                    (" 0042 ", " Harbor, The (1997) ", "Drama"),
                    ("7", "O'Brien & \"Co\" (2000)", "(no genres listed)"),
                    ("8", "Short", None), ("9", None, "Drama"), ("9", None, "Drama")]


def test_catalog_encoding_parameter(spark):
    # A made-up Latin-1 catalog line.
    p = _write("5::Amélie (2001)::Romance\n", encoding="latin-1")
    assert files.read_movies(spark, p, encoding="ISO-8859-1").first().title == "Amélie (2001)"
    assert "�" in files.read_movies(spark, p).first().title


def test_ratings_keep_junk(spark):
    # Made-up rating lines, junk values included.
    p = _write("1::007::five::2021-05-04\n2::3::4,5::\n3::4\n")
    rows = [tuple(r) for r in files.read_ratings(spark, p).collect()]
    assert rows == [("1", "007", "five", "2021-05-04"), ("2", "3", "4,5", None), ("3", "4", None, None)]


def test_tsv_null_marker_and_unclosed_quote(spark):
    # Made-up title rows, one opening with an unclosed quote.
    header = "\t".join(files.TITLE_BASICS_COLUMNS)
    p = _write(header + "\n"
               "tt0000001\tmovie\t\"Unclosed start\t\"Unclosed start\t0\t1999\t\\N\t90\tDrama\n"
               "tt0000002\tshort\tPlain\tPlain\t0\t2001\t\\N\t\\N\tComedy,Drama\n")
    rows = files.read_title_basics(spark, p).collect()
    assert [r.tconst for r in rows] == ["tt0000001", "tt0000002"]
    assert rows[0].primaryTitle == '"Unclosed start' and rows[0].endYear is None
    assert rows[1].runtimeMinutes is None and rows[1].genres == "Comedy,Drama"
