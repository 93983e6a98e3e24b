"""Words of reviews against plain Python."""

import unicodedata
from collections import Counter
from math import log

from recflow.operators.review_words import review_words
from recflow.plans import data, reports


def plain_words(text):
    inner = lambda c: unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd"
    return "".join(c if inner(c) else " " for c in text).split(" ")


def plain_table(reviews, n=20):
    uses = {}
    for movie, text in reviews:
        digits = (movie or "").strip(" ")
        if digits.isascii() and digits.isdigit() and len(digits) <= 10 and int(digits) < 1 << 31 and text is not None:
            uses.setdefault(int(digits), Counter()).update(w.lower() for w in plain_words(text) if w)
    uses = {m: c for m, c in uses.items() if c}
    holding = Counter(w for c in uses.values() for w in c)
    out = []
    for movie, counts in uses.items():
        weighed = [(-round(k * log(len(uses) / holding[w]), 6), -k, w) for w, k in counts.items()]
        out += [(movie, rank, w, -k, -weight) for rank, (weight, k, w) in enumerate(sorted(weighed, key=lambda x: (*x[:2], x[2].encode()))[:n], 1)]
    return sorted(out)


def test_reviews_of_the_log(spark, odd):
    reviews = [(r.movie_id, r.text) for r in data.reviews(spark, odd).collect()]
    assert sorted(map(tuple, reports.review_words(spark, odd).collect())) == plain_table(reviews)


def test_scripts_marks_digits_and_junk(spark):
    texts = ["Meh, meh; MEH-42!", "noël noël ́x", "𝒜bc 日本語 ２３ Ⅷ ½", "नमस्ते दुनिया", "🙂👍", "", None, "a�b", "Straße ǅ ΑΣ"]
    reviews = [(str(i % 4), t) for i, t in enumerate(texts * 2)] + [("x", "junk id"), (None, "no id"), (" 007 ", "late"), ("7", "late early")]
    got = review_words(spark.createDataFrame(reviews, "movie_id string, text string"), 5).collect()
    assert sorted(map(tuple, got)) == plain_table(reviews, 5)
    assert review_words(spark.createDataFrame([], "movie_id string, text string")).isEmpty()
