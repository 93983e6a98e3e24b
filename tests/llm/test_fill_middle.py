"""Texts rearranged for filling gaps, against a plain version of the same rule."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from recflow.llm import jobs
from recflow.llm.fill_middle import fill_in_middle, restored
from tests.llm.folder import odd_texts, write_documents


def expected(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    first, second, _, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    if order % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_document_as_by_the_plain_rule_and_back(spark, tmp_path):
    texts = write_documents(spark, tmp_path, odd_texts() * 3)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in jobs.gap_filling_texts(spark, str(tmp_path)).collect()}
    assert got == {i: (*(want := expected(i, t))[:4], sha(want[4]), sha(t)) for i, t in texts.items()}
    assert {r[1] for r in got.values()} == {"plain", "psm", "spm"}


def test_other_marks_and_shares(spark):
    docs = spark.createDataFrame([(i, f"one\ntwo {i}\nthree") for i in range(300)] + [(None, "no id\n"), (1, "one\ntwo 1\nthree")], "doc_id long, text string")
    made = fill_in_middle(docs, seed=3, percent=50, suffix_first=100, marks=("[pre]", "[suf]", "[mid]"))
    forms = {r.form: r["count"] for r in made.groupBy("form").count().collect()}
    assert set(forms) == {"plain", "spm"} and 100 < forms["spm"] < 200
    back = made.select("doc_id", restored(F.col("text"), F.col("form"), ("[pre]", "[suf]", "[mid]")).alias("text"))
    assert back.exceptAll(docs).isEmpty() and back.count() == docs.count()
    assert fill_in_middle(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("marks", [("", "<S>", "<M>"), ("<P<", "<S>", "<M>"), (">P", "<S>", "<M>")])
def test_marks_that_a_text_could_complete_are_refused(spark, marks):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([(1, "a")], "doc_id long, text string"), marks=marks)
