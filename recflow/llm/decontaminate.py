"""Search for benchmark passages in documents by Wu-Manber multi-pattern matching.

Patterns are all windows of consecutive benchmark words. A shift table holds, for
each pair of neighbouring words in a pattern, how far the search may move on after
it; a pair in no pattern skips almost a whole window. Where a pair ends a pattern,
the patterns in its bucket are compared word by word.

Patterns go to the tasks in blocks of bounded size. A large benchmark takes several
passes over the documents, with the findings so far kept in a table in between.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.llm.common import raw, stored
from recflow.llm.tokens import slices

#: Letters, digits and everything beyond ASCII make words; capitals become small.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class Patterns:
    """Patterns of one length."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: str) -> None:
        for end in range(self.block, self.length + 1):
            pair, shift = window[end - self.block:end], self.length - end
            self.shifts[pair] = min(shift, self.shifts.get(pair, shift))
        self.buckets[window[-self.block:]].setdefault(window, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The first word of each occurrence and the items that have the passage."""
        length, block, get = self.length, self.block, self.shifts.get
        end, skip = length, length - block + 1
        while end <= len(words):
            pair = tuple(words[end - block:end])
            shift = get(pair, skip)
            if shift:
                end += shift
                continue
            for window, items in self.buckets[pair].items():
                if words[end - length:end - block] == list(window[:-block]):
                    yield end - length, items
            end += 1


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[list[Patterns]]:
    by_length: dict[int, Patterns] = {}
    size = 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").toLocalIterator():
        words = words_of((row["text"] or "").encode())
        length = min(window, len(words))
        for first in range(len(words) - length + 1 if words else 0):
            by_length.setdefault(length, Patterns(length)).add(tuple(words[first:first + length]), row["item"])
        size += len(words) * window * 8
        if size > block_bytes:
            yield list(by_length.values())
            by_length, size = {}, 0
    yield list(by_length.values())


def _search(found: DataFrame, patterns: list[Patterns]) -> DataFrame:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1024)):
            counts, hits, items = [], [], []
            for text, hit, item in zip(raw(batch.column(1)), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                words, hit, item = words_of(text), set(hit), set(item)
                for group in patterns:
                    for first, of in group.search(words):
                        hit.update(range(first, first + group.length))
                        item |= of
                counts.append(len(words))
                hits.append(sorted(hit))
                items.append(sorted(item))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))], names=batch.schema.names)

    return found.mapInArrow(search, found.schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 64 << 20) -> DataFrame:
    """Column ``doc`` (each row without its text), ``text``, ``n_words``, ``hits`` and ``items``.

    ``hits`` are the places of words inside any occurrence of ``window`` consecutive
    words of a benchmark text; a shorter text is one pattern. ``items`` are the ids,
    as text, of the items found; an item without an id is named by the empty text.
    Null and empty texts have no words, on either side. Repeated rows are searched
    each, columns may have any name, and empty tables are allowed on either side.
    """
    others = F.struct(*(docs[c] for c in docs.columns if c != "text"), F.lit(0).cast("byte").alias("_"))
    found = docs.select(others.alias("doc"), "text", F.lit(0).cast("long").alias("n_words"), F.lit([]).cast("array<int>").alias("hits"), F.lit([]).cast("array<string>").alias("items"))
    for number, patterns in enumerate(_blocks(benchmark, window, block_bytes)):
        found = _search(stored(found, "passages") if number else found, patterns)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    clean = find_passages(docs, benchmark, window).where(F.size("hits") == 0)
    return clean.select(*(F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))
