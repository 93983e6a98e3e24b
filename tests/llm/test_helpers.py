"""Helpers that bound what the text operators hold in memory or shuffle."""

import os

import numpy as np
import pyarrow as pa

from recflow.llm.common import WorkTables, with_ids_of
from recflow.llm.suffix_tree import Terms
from recflow.llm.tokens import Encoder, default_vocabulary, slices


def test_slices_keep_every_row_and_their_bounds():
    texts = ["x" * n for n in (0, 3, 50, 4, 4, 4, 1, 200, 0)] + [None, "é" * 5]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": pa.array(texts)})
    parts = [p.column(1).to_pylist() for p in slices(batch, texts=3, size=10)]
    assert [t for p in parts for t in p] == texts
    assert all(len(p) == 1 or len(p) <= 3 and sum(len((t or "").encode()) for t in p) <= 10 for p in parts)
    assert list(slices(batch.slice(0, 0))) == []


def test_ids_chosen_are_all_kept_and_most_others_are_not(spark):
    rows = spark.range(-3000, 3000).selectExpr("id as doc_id", "'text' as text")
    chosen = rows.where("doc_id % 10 = 0").select("doc_id")
    kept = with_ids_of(rows, chosen)
    assert kept.columns == rows.columns
    assert kept.join(chosen, "doc_id").count() == 600 and kept.count() < 700
    assert with_ids_of(rows, chosen.where("false")).count() == 0


def test_work_tables_go_when_the_block_ends(spark):
    with WorkTables() as work:
        rows = work.stored(spark.range(5), "numbers")
        path = rows.inputFiles()[0].removeprefix("file://")
        assert rows.count() == 5 and os.path.exists(path)
    assert not os.path.exists(os.path.dirname(os.path.dirname(path)))


def test_terms_are_found_by_the_first_bits_of_their_keys():
    random = np.random.default_rng(1)
    for size in (0, 1, 5, 50_000):
        keys = np.unique(random.integers(0, 1 << 64, size, np.uint64) & ~np.uint64(1))
        random.shuffle(keys)
        terms = dict(zip(keys.tolist(), range(len(keys))))
        wanted = np.concatenate([keys[::2], random.integers(0, 1 << 64, 1000, np.uint64) & ~np.uint64(1)])
        known, found = Terms(keys, np.arange(len(keys), dtype=float)).find(wanted)
        assert known.tolist() == [k in terms for k in wanted.tolist()] and found.tolist() == [terms[k] for k in wanted[known].tolist()]


def test_words_have_the_library_s_ids_and_plain_ones_need_no_search(monkeypatch):
    coder, searched, whole = Encoder(default_vocabulary()), [], Encoder._whole
    monkeypatch.setattr(Encoder, "_whole", lambda self, texts: searched.extend(texts) or whole(self, texts))
    want = lambda texts: [np.array(coder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    plain = ["Zwei Wörter, ein Été!\nNeue Zeile. (übrig) zwei Wörter,"]
    assert coder.encode(plain) == want(plain) and searched == ["Zwei", " (übrig)"]
    random = np.random.default_rng(2)  # made-up texts of letters, marks, digits and all kinds of white space
    odd = ["".join(random.choice(list("aZéßÿ×ñ'!,._<|>[]\\^0 9\n  sStdÀ\t日º"), n)) for n in random.integers(0, 60, 3000)] + ["it's we'll 's a' <|endoftext|> a<|endoftext|>", "a\n!b\n\nc"]
    assert coder.encode(odd) == want(odd)
