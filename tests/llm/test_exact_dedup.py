"""Documents with a text that was there before."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from recflow.llm import exact_dedup, jobs
from recflow.llm.perfect_hash import PerfectHash
from tests.llm.folder import odd_texts, write_documents


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_every_key_has_a_number_of_its_own(n):
    keys = np.random.default_rng(n).integers(0, 1 << 63, (n, 4), np.uint64)
    built = PerfectHash.build(keys)
    again = PerfectHash(built.sizes, built.bits)
    assert sorted(again.numbers(keys).tolist()) == list(range(n))
    assert again.numbers(keys + np.uint64(1)).max(initial=-1) < n


def test_every_document_finds_the_first_of_its_text(spark, tmp_path):
    texts = write_documents(spark, tmp_path, odd_texts() + ["many copies"] * 500 + odd_texts())
    groups = {}
    for i, text in texts.items():
        groups.setdefault(hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()).hexdigest(), []).append(i)
    got = sorted(map(tuple, jobs.repeated_documents(spark, str(tmp_path)).collect()))
    assert got == sorted((i, min(ids), len(ids), i == min(ids), sha) for sha, ids in groups.items() for i in ids)


@pytest.mark.parametrize("earlier", ["true", "false", "doc_id % 2 = 0"])
def test_what_was_earlier_does_not_change_the_result(spark, monkeypatch, earlier):
    monkeypatch.setattr(exact_dedup, "PART_ROWS", 50)
    docs = spark.createDataFrame([(i, f"text {i % 90}") for i in range(400)], "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_repeats(docs, F.expr(earlier)).collect()}
    assert got == {i: (i % 90, 5 if i % 90 < 40 else 4, i < 90) for i in range(400)}
    assert sorted(r.doc_id for r in exact_dedup.drop_repeats(docs, F.expr(earlier)).collect()) == list(range(90))


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (2, "a"), (2, "a"), (None, "b"), (2, "c")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_repeats(docs, F.lit(None).cast("boolean")).collect()}
    assert got == {(None, 2, 3, False), (2, 2, 3, True), (None, None, 1, True), (2, 2, 1, True)}
    assert exact_dedup.find_repeats(docs.limit(0), F.lit(True)).isEmpty()
