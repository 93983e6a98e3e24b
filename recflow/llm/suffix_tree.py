"""A language model of word sequences: a probabilistic suffix tree.

The next word depends on a context of variable length: the last character before
it, the last word, or the last two words. A context becomes a state of the tree only
for next words that follow it so much more often than the next shorter state tells
that the gain pays for keeping them. Their probabilities are smoothed with those of
the shorter state, which also shares out what they leave among all other words. A
word is scored by the longest state that fits. At the root, every count has one
added, and all words that were not learned are one more word.

All texts are counted, and a sequence counts from the same few occurrences on,
however many texts there are; so the tree grows with them. It is a stored table. A
score is a sum with one term for each word, context and sequence that the table has:
what it adds to the shorter state's. Tasks hold the terms of the most frequent ones, a
bounded number, and ask for all others: a task sends the keys in lists, one for each
bucket of the table, and gets back what they add to each of its texts. A word or a pair
of words is the context of what follows it wherever it stands, so what it adds as a context
is a part of its own term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.llm.common import WorkTables, raw, release_shuffles, small_batches, stored
from recflow.llm.shingles import hashed_words, mixed
from recflow.llm.tokens import slices

#: The token at the end of a text, and its last byte. Words hold no white space.
END, _END_BYTE = np.uint64(3), 10
#: What stands in place of the second last word in shorter sequences.
_ALONE, _CHARACTER, _WORD = (np.uint64(i) for i in range(3))
#: Rows that a worker adds up before it hands them on; Spark goes on adding them in the same task.
_ROWS_HELD, _ROWS_SENT = 400_000, 50_000
#: Words that a worker holds; codes of sequences that it holds, and about as many that a bucket of them has.
_WORDS_HELD, _CODES_HELD = 1_000_000, 2_000_000
#: Keys set three of so many bits each, a Bloom filter of 16 MB whatever the data. A bit's place is a part of the key.
_BITS, _PARTS = 1 << 27, (1, 19, 37)
#: Sequences whose terms a task asks for at once, and bytes of text for each bucket of the words and the tree.
_ASKED, _BYTES_A_BUCKET = 700_000, 12_000_000
#: Texts and bytes that a worker splits into words at once.
_SLICE = 128, 1 << 19
#: A text's sums while its terms are added up.
_TEXT = np.dtype([("no_id", bool), ("doc_id", np.int64), ("text_key", np.int64), ("n_tokens", np.int64), ("n_known", np.int64), ("base_score", float), ("score", float)])
#: How much the shorter state counts in a kept word's probability, in occurrences.
_WEIGHT = 2.0
_SEQUENCE = ["second", "last", "word"]


def _context(second: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mixed(mixed(second, 1) + last, 2)


def _key_after(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(context + word, 3) & ~np.uint64(1)


def _key(second: np.ndarray, last: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One even number for a sequence."""
    return _key_after(_context(second, last), word)


class Terms:
    """Terms by key, and the ``root`` terms of single words. Terms of one key are added up.

    Keys are evenly spread, so their first bits tell almost exactly where one stands.
    """

    def __init__(self, keys: np.ndarray, terms: np.ndarray, n: np.ndarray | None = None) -> None:
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        self.keys, self.terms = np.append(keys, ~np.uint64(0)), np.bincount(which, terms, len(keys) + 1)
        self.root = None if n is None else np.log10(np.append(n[first], 0) + 1.0)
        bits = len(keys).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.first = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    @classmethod
    def of(cls, tree: pa.Table) -> Terms:
        return cls(tree.column("key").to_numpy().view(np.uint64), tree.column("term").to_numpy(), tree.column("n").to_numpy())

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys there are, and the terms of those."""
        known, at = self.places(keys)
        return known, self.terms[at]

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which keys there are, and where those stand."""
        at = self.first[keys >> self.shift]
        behind = np.flatnonzero(self.keys[at] < keys)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < keys[behind]]
        known = self.keys[at] == keys
        return known, at[known]


class Tokens:
    """The tokens of some texts as hashes, what stands before them, and their place in the text."""

    def __init__(self, texts: list[bytes]) -> None:
        words, characters, cuts = hashed_words(texts)
        self.sizes = np.diff(cuts) + 1
        self.owner = np.repeat(np.arange(len(texts)), self.sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.word, self.character = np.full(len(self.owner), END), np.full(len(self.owner), _END_BYTE, np.uint64)
        inner = np.ones(len(self.owner), bool)
        inner[self.first + self.sizes - 1] = False
        self.word[inner], self.character[inner] = words, characters
        self.place = np.arange(len(self.owner)) - self.first[self.owner]
        self.last, self.second = np.roll(self.word, 1), np.roll(self.word, 2)
        self.before = np.where(self.place > 0, np.roll(self.character, 1), np.uint64(_END_BYTE))


def _merged(parts: Iterable[list[np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows whose last column is a count, added up for equal rows as far as memory allows."""
    held: list[list[np.ndarray]] = []

    def merge() -> list[np.ndarray]:
        *columns, n = (np.concatenate(c) for c in zip(*held))
        _, at, which = np.unique(_key(*columns), return_index=True, return_inverse=True)
        return [*(c[at] for c in columns), np.bincount(which, n, len(at)).astype(np.int64)]

    def batches(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        whole = pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in rows], names)
        yield from (whole.slice(i, _ROWS_SENT) for i in range(0, whole.num_rows, _ROWS_SENT))

    for part in parts:
        held.append(part)
        if sum(len(p[0]) for p in held) > _ROWS_HELD:
            held[:] = [merge()]
            if len(held[0][0]) > _ROWS_HELD // 2:
                yield from batches(held.pop())
    if held:
        yield from batches(merge())


def count_words(texts: DataFrame, buckets: int, least: int) -> DataFrame:
    """``word``, a hash, its last ``byte`` and ``n``; ``before`` is -1 there.

    More rows have the ``n`` of those that follow a word whose last byte is ``before``, if they are ``least`` or more,
    beside ``n_word``, the number of all. A task sends each word once, with what stands before it, packed by bucket.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def packed() -> pa.RecordBatch:
            word, byte, before = (np.concatenate(part) for part in zip(*held))
            held.clear()
            word, first, which = np.unique(word, return_index=True, return_inverse=True)
            after, n = np.unique(which << 8 | before, return_counts=True)
            ends = np.searchsorted((word >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
            cuts = np.searchsorted(after, ends << 8)
            sizes, byte = np.bincount(after >> 8).astype(np.uint16), byte[first]
            parts = [(ends[i], ends[i + 1], cuts[i], cuts[i + 1]) for i in range(buckets)]
            columns = [[word[i:j].tobytes() for i, j, _, _ in parts], [byte[i:j].tobytes() for i, j, _, _ in parts], [sizes[i:j].tobytes() for i, j, _, _ in parts],
                       [after[k:m].astype(np.uint8).tobytes() for _, _, k, m in parts], [n[k:m].astype(np.uint32).tobytes() for _, _, k, m in parts]]
            return pa.RecordBatch.from_arrays([pa.array(range(buckets), pa.int64()), *(pa.array(c, pa.binary()) for c in columns)], ["bucket", "words", "bytes", "sizes", "before", "n"])

        for part in (part for whole in batches for part in slices(whole, *_SLICE)):
            t = Tokens(raw(part.column(0)))
            held.append((t.word, t.character.astype(np.uint8), t.before.astype(np.uint8)))
            if sum(len(h[0]) for h in held) > _WORDS_HELD:
                yield packed()
        if held:
            yield packed()

    def count(table: pa.Table) -> pa.Table:
        whole = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        word, first, which = np.unique(whole("words", np.uint64), return_index=True, return_inverse=True)
        after, at = np.unique(np.repeat(which, whole("sizes", np.uint16)) << 8 | whole("before", np.uint8), return_inverse=True)
        n, byte = np.bincount(at, whole("n", np.uint32), len(after)).astype(np.int64), whole("bytes", np.uint8)[first].astype(np.int64)
        n_word = np.bincount(after >> 8, n, len(word)).astype(np.int64)
        often = n >= least
        of = after[often] >> 8
        columns = [(word.view(np.int64), word[of].view(np.int64)), (byte, byte[of]), (np.full(len(word), -1), after[often] & 255), (n_word, n[often]), (n_word, n_word[of])]
        return pa.table([np.concatenate(c) for c in columns], ["word", "byte", "before", "n", "n_word"])

    packed = texts.select("text").mapInArrow(pack, "bucket long, words binary, bytes binary, sizes binary, before binary, n binary")
    return packed.groupBy("bucket").applyInArrow(count, "word long, byte long, before long, n long, n_word long")


def _keyed(sequences: DataFrame) -> DataFrame:
    """``key`` in place of the columns of a sequence."""
    rest = [f for f in sequences.schema if f.name not in _SEQUENCE]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = _key(*(batch.column(i).to_numpy().view(np.uint64) for i in range(3)))
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *batch.columns[3:]], ["key", *(f.name for f in rest)])

    types = "".join(f", {f.name} {f.dataType.simpleString()}" for f in rest)
    return sequences.select(*_SEQUENCE, *(f.name for f in rest)).mapInArrow(add, "key long" + types)


def _bitmap(keyed: DataFrame) -> Broadcast:
    place = F.col("place") + 1
    keyed = keyed.select(F.explode(F.array(*(F.shiftright("key", part).bitwiseAND(F.lit(_BITS - 1)) for part in _PARTS))).alias("place"))
    bits = keyed.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("at")).groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).toArrow()
    out = np.zeros((_BITS >> 15, 4096), np.uint8)
    for bucket, part in zip(bits.column("bucket").to_pylist(), bits.column("bits").to_pylist()):
        out[bucket - 1] = np.frombuffer(part, np.uint8)
    return keyed.sparkSession.sparkContext.broadcast(out.ravel())


def _in(bitmap: Broadcast, keys: np.ndarray) -> np.ndarray:
    """True for all keys of the bitmap, and for a few others."""
    found = np.ones(len(keys), bool)
    for part in _PARTS:
        left = np.flatnonzero(found)
        place = keys[left] >> np.uint64(part) & np.uint64(_BITS - 1)
        found[left] = bitmap.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
    return found


def _codes(keys: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket and 24 more bits of each key, in one number."""
    return (keys >> np.uint64(33)) % np.uint64(buckets) << np.uint64(24) | keys >> np.uint64(1) & np.uint64(0xFFFFFF)


def _shortened(codes: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted codes of one bucket in some 18 bits each: two bytes, and steps from one value of the third byte to the next."""
    steps = np.zeros(len(codes) + 256, bool)
    steps[(codes >> np.uint64(16) & np.uint64(255)).astype(np.int64) + np.arange(len(codes))] = True
    return codes.astype("<u2").tobytes(), np.packbits(steps).tobytes()


def _restored(low: bytes, steps: bytes) -> np.ndarray:
    low = np.frombuffer(low, "<u2").astype(np.uint32)
    return low | (np.flatnonzero(np.unpackbits(np.frombuffer(steps, np.uint8))) - np.arange(len(low))).astype(np.uint32) << np.uint32(16)


def _often(texts: DataFrame, found: Callable[[Tokens], list[np.ndarray]], least: int, buckets: int) -> Broadcast:
    """A bitmap of the codes of all sequences that occur ``least`` times, and of a few others.

    Most sequences are rare. So before any is counted by name, all are counted by code: a
    task sends some 18 bits for each, packed by bucket, and a bucket fits in a task.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            codes = np.sort(np.concatenate(held))
            held.clear()
            codes = codes[np.append(np.ones(min(least, len(codes)), bool), codes[least:] != codes[:-least])]  # no more than ``least`` of each
            ends = np.searchsorted(codes, np.arange(1, buckets + 1, dtype=np.uint64) << np.uint64(24))
            used = [(i, *_shortened(codes[start:end])) for i, (start, end) in enumerate(zip(np.append(0, ends[:-1]), ends)) if start < end]
            return pa.RecordBatch.from_pylist([dict(zip(["bucket", "codes", "steps"], row)) for row in used], pa.schema([("bucket", pa.int64()), ("codes", pa.binary()), ("steps", pa.binary())]))

        for part in (part for whole in batches for part in slices(whole, *_SLICE)):
            held.append(_codes(_key(*found(Tokens(raw(part.column(0))))), buckets))
            if sum(map(len, held)) > _CODES_HELD:
                yield packed()
        if held:
            yield packed()

    def count(table: pa.Table) -> pa.Table:
        codes = [_restored(*row) for row in zip(table.column("codes").to_pylist(), table.column("steps").to_pylist())]
        codes, n = np.unique(np.concatenate(codes), return_counts=True)
        codes = np.uint64(table.column("bucket")[0].as_py()) << np.uint64(24) | codes[n >= least].astype(np.uint64)
        return pa.table({"key": mixed(codes, 4).view(np.int64)})

    return _bitmap(texts.select("text").mapInArrow(pack, "bucket long, codes binary, steps binary").groupBy("bucket").applyInArrow(count, "key long"))


def _count_sequences(texts: DataFrame, least: int, parts: Broadcast, longest: bool, tokens: int) -> DataFrame:
    """Sequences of two words, or of three if ``longest``, that occur ``least`` times.

    ``parts`` is a bitmap of the shorter sequences that do; no other can be part of one.
    ``tokens`` is the number of tokens in ``texts``.
    """

    def found(t: Tokens) -> list[np.ndarray]:
        if longest:
            often = _in(parts, _key(np.full_like(t.word, _WORD), t.last, t.word))
            at = np.flatnonzero(often & np.roll(often, 1) & (t.place > 1))
            return [t.second[at], t.last[at], t.word[at]]
        often = _in(parts, _key(np.full_like(t.word, _ALONE), np.zeros_like(t.word), t.word))
        at = np.flatnonzero(often & np.roll(often, 1) & (t.place > 0))
        return [np.full(len(at), _WORD), t.last[at], t.word[at]]

    buckets = 1 + tokens // _CODES_HELD
    frequent = _often(texts, found, least, buckets)

    def named(t: Tokens) -> list[np.ndarray]:
        rows = found(t)
        left = _in(frequent, mixed(_codes(_key(*rows), buckets), 4))
        return [*(c[left] for c in rows), np.ones(np.count_nonzero(left), np.int64)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged((named(Tokens(raw(part.column(0)))) for whole in batches for part in slices(whole, *_SLICE)), [*_SEQUENCE, "n"])

    counts = texts.select("text").mapInArrow(count, "second long, last long, word long, n long")
    return counts.groupBy(*_SEQUENCE).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _level(sequences: DataFrame, gain: float, name: str, tables: WorkTables, few_contexts: bool = False) -> DataFrame:
    """Adds ``rest``, the context's term, ``term``, the sequence's own, and the ``score`` of its last word.

    ``size`` is how often the context occurs, ``shorter`` the score by the shorter state.
    A next word is kept if it adds more than ``gain`` to the log likelihood of the texts.
    """
    before = F.pow(F.lit(10.0), "shorter")
    rows = sequences.withColumn("before", before).withColumn("p", (F.col("n") + _WEIGHT * F.col("before")) / (F.col("size") + _WEIGHT))
    rows = rows.withColumn("kept", (F.col("p") > F.col("before")) & (F.col("n") * F.log(F.col("p") / F.col("before")) > gain))
    left = lambda c: F.greatest(1 - F.sum(c), F.lit(1e-9))
    with WorkTables() as counted:
        rows = counted.stored(rows, f"{name}-counts")
        states = rows.where("kept").groupBy("second", "last").agg(F.log10(left("p") / left("before")).alias("rest"))
        rows = rows.join(F.broadcast(states) if few_contexts else states, ["second", "last"], "left")
        term = F.when(F.col("kept"), F.log10("p") - F.col("shorter") - F.col("rest")).otherwise(0.0)
        rows = rows.select(*_SEQUENCE, "n", "size", "kept", "rest", term.alias("term"), (F.col("shorter") + F.coalesce("rest", F.lit(0.0)) + term).alias("score"))
        rows = tables.stored(rows, name)
    release_shuffles(rows.sparkSession)
    return rows


def learn_tree(texts: DataFrame, counts: DataFrame, tokens: int, base: float, least: int = 5, gain: float = 20.0) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``term`` and ``n`` of every learned word and sequence of the tree, and the terms of last characters.

    A key may have two rows, one of them for what it adds as a context. ``counts`` are those of ``count_words``.
    """
    number = lambda n: F.lit(int(n)).cast("long")
    words = counts.where("before = -1")
    frequent = words.where(F.col("n") >= least)  # no other word is part of a sequence that counts
    alone = lambda words: words.select(number(_ALONE).alias("second"), number(0).alias("last"), "word", F.log10(F.col("n") + 1.0).alias("term"), "n")
    root = F.log10(F.col("n_word") + 1.0) - base
    with WorkTables() as tables:
        endings = words.groupBy(F.col("byte").alias("last")).agg(F.sum("n").alias("size"))
        by_character = counts.where("before >= 0").select(number(_CHARACTER).alias("second"), F.col("before").alias("last"), "word", "n", root.alias("shorter"))
        by_character = _level(by_character.join(F.broadcast(endings), "last"), gain, "after-characters", tables, few_contexts=True).where("kept")
        rest = by_character.groupBy(F.col("last").alias("byte")).agg(F.first("rest").alias("rest"))
        rests = np.zeros(256)
        for byte, term in rest.collect():
            rests[byte] = term

        pairs = _count_sequences(texts, least, _bitmap(_keyed(alone(frequent))), False, tokens)
        of_last = frequent.select(F.col("word").alias("last"), "byte", F.col("n").alias("size"))
        term = by_character.select(F.col("last").alias("byte"), "word", "term")
        by_word = pairs.join(of_last, "last").join(frequent.select("word", root.alias("root")), "word").join(term, ["byte", "word"], "left").join(F.broadcast(rest), "byte", "left")
        by_word = _level(by_word.select(*_SEQUENCE, "n", "size", (F.col("root") + F.coalesce("rest", F.lit(0.0)) + F.coalesce("term", F.lit(0.0))).alias("shorter")), gain, "after-words", tables)

        triples = _count_sequences(texts, least, _bitmap(_keyed(by_word.select(*_SEQUENCE))), True, tokens)
        triples = triples.join(by_word.select("last", "word", F.col("score").alias("shorter")), ["last", "word"])
        triples = triples.join(by_word.select(F.col("last").alias("second"), F.col("word").alias("last"), F.col("n").alias("size")), ["second", "last"])
        by_pair = _level(triples, gain, "after-pairs", tables).where("kept")

        tree = alone(words).unionByName(by_character.select(*_SEQUENCE, "term", "n"))
        for kept, second, last in ((by_word.where("kept"), number(_ALONE), number(0)), (by_pair, number(_WORD), F.col("second"))):
            contexts = kept.groupBy("second", "last").agg(F.first("rest").alias("term"), F.first("size").alias("n"))
            tree = tree.unionByName(kept.select(*_SEQUENCE, "term", "n"))
            tree = tree.unionByName(contexts.select(second.alias("second"), last.alias("last"), F.col("last").alias("word"), "term", "n"))
        return stored(_keyed(tree), "tree"), rests


def _ask(texts: DataFrame, held: Terms, rests: np.ndarray, learned: Broadcast, buckets: int) -> DataFrame:
    """Sums of the terms that tasks hold, and the sequences whose terms they have to ask for.

    A task gathers texts in chunks. A chunk gives one row with all its texts (``own``), and
    for each bucket one row with the keys asked for and the texts that they are for.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = count(TaskContext.get().partitionId() << 32)
        own: list[np.ndarray] = []
        asked: list[tuple[np.ndarray, np.ndarray]] = []

        def chunk() -> pa.RecordBatch:
            texts_of = np.concatenate(own)
            key, of = (np.concatenate(part) for part in zip(*asked))
            own.clear()
            asked.clear()
            place = (key >> np.uint64(33)) % np.uint64(buckets) << np.uint64(16) | of
            order = np.argsort(place)
            ends = np.searchsorted(place, np.arange(1, buckets + 1, dtype=np.uint64) << np.uint64(16), sorter=order)
            key, of = key[order], of[order]
            cuts = [(bucket, i, j) for bucket, (i, j) in enumerate(zip(np.append(0, ends[:-1]).tolist(), ends.tolist())) if i < j]
            name = next(names)
            return pa.RecordBatch.from_arrays([
                pa.array([name] * (len(cuts) + 1), pa.int64()), pa.array([name % buckets, *(bucket for bucket, _, _ in cuts)], pa.int64()),
                pa.array([b"", *(key[i:j].tobytes() for _, i, j in cuts)], pa.binary()), pa.array([b"", *(of[i:j].tobytes() for _, i, j in cuts)], pa.binary()),
                pa.array([texts_of.tobytes(), *[None] * len(cuts)], pa.binary())], ["chunk", "bucket", "keys", "texts", "own"])

        def add(rows: np.ndarray, key: np.ndarray, of: np.ndarray, first: int, single: bool) -> None:
            known, at = held.places(key)
            rows["score"] += np.bincount(of[known], held.terms[at], len(rows))
            if single:
                rows["n_known"], rows["base_score"] = np.bincount(of[known], minlength=len(rows)), np.bincount(of[known], held.root[at], len(rows))
            asked.append((key[~known] | np.uint64(single), (of[~known] + first).astype(np.uint16)))  # keys are even; odd stands for a word alone

        for batch in (part for whole in batches for part in slices(whole, *_SLICE)):
            if own and (sum(len(key) for key, _ in asked) > _ASKED or sum(map(len, own)) + batch.num_rows > 1 << 16):
                yield chunk()
            t = Tokens(raw(batch.column(3)))
            none, first = np.zeros(1, np.uint64), sum(map(len, own))
            rows = np.zeros(batch.num_rows, _TEXT)
            for i, name in enumerate(("no_id", "doc_id", "text_key")):
                rows[name] = batch.column(i).to_numpy(zero_copy_only=False)
            rows["n_tokens"] = t.sizes
            rows["score"] = np.bincount(t.owner, rests[t.before], len(rows))
            for depth, (second, last) in enumerate(((none, none), (none + _CHARACTER, t.before), (none + _WORD, t.last))):
                key = _key(second, last, t.word)
                left = np.flatnonzero(_in(learned, key) & (t.place >= depth - 1))
                add(rows, key[left], t.owner[left], first, not depth)
            left = left[t.place[left] < t.sizes[t.owner[left]] - 1] + 1  # three words are learned only if the tree has the first two
            key = _key(t.second[left], t.last[left], t.word[left])
            found = _in(learned, key)
            add(rows, key[found], t.owner[left[found]], first, False)
            own.append(rows)
        if own:
            yield chunk()

    return texts.mapInArrow(ask, "chunk long, bucket long, keys binary, texts binary, own binary")


def _answer(asked: pa.Table, tree: pa.Table) -> pa.Table:
    """What the terms of one bucket add to each text of each chunk."""
    terms, sums = Terms.of(tree), []
    for wanted, texts in zip(asked.column("keys"), asked.column("texts")):
        key, of = np.frombuffer(wanted.as_buffer(), np.uint64), np.frombuffer(texts.as_buffer(), np.uint16)
        single, key = (key & np.uint64(1)).astype(bool), key & ~np.uint64(1)
        known, at = terms.places(key)
        single, of = single[known], of[known]
        first = np.flatnonzero(np.append(True, of[1:] != of[:-1])[:len(of)])
        add = lambda values: np.add.reduceat(values, first) if len(first) else values
        sums.append([of[first].tobytes(), add(single.astype(np.int32)).astype(np.int32).tobytes(), add(np.where(single, terms.root[at], 0.0)).tobytes(), add(terms.terms[at]).tobytes()])
    columns = [pa.array(c, pa.binary()) for c in zip(*sums)] if sums else [pa.array([], pa.binary())] * 4
    return pa.table([asked.column("chunk"), *columns, asked.column("own")], ["chunk", "texts", "n_known", "base_score", "score", "own"])


def _add_up(answers: pa.Table) -> pa.Table:
    """The texts of one chunk with all that was added to them."""
    rows = np.frombuffer(next(own for own in answers.column("own").to_pylist() if own is not None), _TEXT).copy()
    for part in answers.select(["texts", "n_known", "base_score", "score"]).to_batches():
        for texts, *more in zip(*part.columns):
            of = np.frombuffer(texts.as_buffer(), np.uint16)  # each text once
            for name, kind, values in zip(("n_known", "base_score", "score"), (np.int32, float, float), more):
                rows[name][of] += np.frombuffer(values.as_buffer(), kind)
    return pa.table({name: np.ascontiguousarray(rows[name]) for name in _TEXT.names})


def score_texts(texts: DataFrame, least: int = 5, held_part: float = 1e-6) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each text.

    ``texts`` has ``doc_id``, ``text`` and ``learn``, true for texts to learn from; other
    columns do not matter. Tokens are words, A to Z made small, and one end. The base
    score is that of the root alone, ``score`` that of the tree, both as log10. Sequences
    count from ``least`` occurrences on. Tasks hold what makes up ``held_part`` of all
    tokens; this does not change the scores. A null text is empty and has its end alone.
    Rows that repeat id and text give one row, a null id included. An empty table gives no
    rows; without texts to learn from, the root is all there is. ``texts`` has to give its rows in
    the same order whenever a lost task reads them again, as a stored table does.
    """
    texts = texts.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn"))
    buckets = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_A_BUCKET
    with WorkTables() as tables, small_batches(texts.sparkSession):
        counts = tables.stored(count_words(texts.where("learn"), buckets, least), "words")
        size = counts.where("before = -1").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
        base = float(np.log10(size["n"] + size["v"] + 1))
        tree, rests = learn_tree(texts.where("learn"), counts, size["n"], base, least)
    release_shuffles(texts.sparkSession)
    often = F.col("n") >= held_part * size["n"]
    held = Terms.of(tree.where(often).select("key", "term", "n").toArrow())  # a few times 1 / held_part rows at most
    named = texts.select(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    asked = _ask(named, held, rests, _bitmap(tree), buckets)
    others = tree.where(~often).select(F.pmod(F.shiftrightunsigned("key", 33), F.lit(buckets)).alias("bucket"), "key", "term", "n")
    answers = asked.groupBy("bucket").cogroup(others.groupBy("bucket")).applyInArrow(
        _answer, "chunk long, texts binary, n_known binary, base_score binary, score binary, own binary")
    scores = answers.groupBy("chunk").applyInArrow(_add_up, "no_id boolean, doc_id long, text_key long, n_tokens long, n_known long, base_score double, score double")
    whole = lambda score: (F.col(score) - base * F.col("n_tokens")).alias(score)
    return scores.dropDuplicates(["no_id", "doc_id", "text_key"]).select(F.when(~F.col("no_id"), F.col("doc_id")).alias("doc_id"), "n_tokens", "n_known", F.lit(size["n"]).cast("long").alias("train_tokens"), whole("base_score"), whole("score"))
