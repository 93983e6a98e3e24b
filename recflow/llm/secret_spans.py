"""Secrets in texts: passwords, access keys and tokens.

Secrets of a known form are found by patterns. They also teach a linear-chain
conditional random field to tag words as the beginning of a secret, its inside, or
neither, by their form, the words next to them and what else the text holds. Made-up
secrets in other forms teach it what no pattern lists. The tagger then tags every word
of every text.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.llm.common import raw
from recflow.llm.shingles import mixed
from recflow.llm.tokens import slices
from recflow.operators.interactions import top_per_key

KINDS = ("assign", "access", "hex")
TAGGED = "tagged"
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
_NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS, _HEX = re.compile(rb"AKIA[A-Z0-9]+"), re.compile(rb"[0-9a-f]{16,}")
_NAMED = re.compile(rb"pass(?:word|wd|phrase|code)|secret|token|api[_ -]?key|credential|bearer")
_EDGES = b"\"'`.,;:!?()[]{}<>="

#: Tables for ``bytes.translate`` that turn bytes of a kind into 1 and all others into 0.
_DIGITS, _SMALL, _CAPITALS, _SPACE, _ASSIGNS, _AROUND = (
    bytes(c in of for c in range(256)) for of in (b"0123456789", string.ascii_lowercase.encode(), string.ascii_uppercase.encode(), b" \t\n\x0b\x0c\r", b":=", _EDGES + b" \t\n\x0b\x0c\r"))
#: A bit for each letter and digit, and one for each other character, some of which share theirs.
_PLAIN, _OTHER = np.zeros(256, np.uint64), np.uint64(1) << np.arange(256, dtype=np.uint64) % np.uint64(64)
_PLAIN[list((string.digits + string.ascii_letters).encode())] = np.uint64(1) << np.arange(62, dtype=np.uint64)
_OTHER[_PLAIN > 0] = 0

#: Features are hashed to so many weights, those of fewer than ``_FEW`` values apart.
WEIGHTS, _FEW = 1 << 15, 32
#: So many words after a name may be its secret; a word of so many bytes may be odd.
_REACH, _LEAST = 3, 8
#: The tagger learns from groups of so many neighbouring words. Neighbours are told by so many characters.
_TRAINED, _TOLD = 24, 8
_OUTSIDE, _BEGIN, _INSIDE = range(3)
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def known_secrets(text: bytes) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) in bytes, in that order."""
    small, found = text.lower(), []
    if any(name in small for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


class Words:
    """The words of some texts: where they are, and their features, a row for each."""

    def __init__(self, texts: list[bytes]) -> None:
        joined = b"\n".join(texts) + b"\n"
        lower = joined.lower()
        data, small = np.frombuffer(joined, np.uint8), np.frombuffer(lower, np.uint8)
        are = lambda kind: np.frombuffer(joined.translate(kind), bool)
        turns = np.flatnonzero(np.diff(are(_SPACE), prepend=True))
        self.first, self.last = turns[::2], turns[1::2]
        self.begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        self.cuts = np.searchsorted(self.first, self.begins)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.cuts))
        #: Rows of the words if there is one more before, between and after the texts.
        self.row = np.arange(len(self.first)) + self.owner + 1

        solid, assigning, digit = ~are(_AROUND), are(_ASSIGNS), are(_DIGITS)
        n_solid, n_ends, ends = self._counts(solid), self._counts(assigning), np.flatnonzero(assigning)
        solid = np.append(np.flatnonzero(solid), 0)

        def bare(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            a, b = n_solid[first], n_solid[last]
            return np.where(a < b, solid[a], first), np.where(a < b, solid[b - 1] + 1, first)

        self.start, self.end = bare(self.first, self.last)
        cut = n_ends[self.end] > n_ends[self.start]
        start = self.start.copy()
        start[cut] = ends[n_ends[self.end[cut]] - 1] + 1
        start, end = bare(start, self.end)  # a value without its name
        size = end - start
        n_digits, n_changes = self._counts(digit), self._counts(np.diff(digit, prepend=False))
        n_humps = self._counts(np.append(False, are(_SMALL)[:-1] & are(_CAPITALS)[1:]))
        digits, changes = n_digits[end] - n_digits[start], np.where(size > 0, n_changes[end] - n_changes[np.minimum(start + 1, end)], 0)
        odd = (self.last - self.first >= _LEAST) & ((n_digits[self.last] > n_digits[self.first]) | (n_humps[self.last] > n_humps[self.first + 1]))
        inside = np.stack([start, end], axis=1).ravel()
        held, other = (np.where(size > 0, np.bitwise_or.reduceat(np.take(bits, data), inside)[::2], np.uint64(0)) if len(inside) else bits[:0] for bits in (_PLAIN, _OTHER))
        self.odd, n_odd = np.flatnonzero(odd), np.bincount(self.owner[odd], minlength=len(texts))
        about = 2 * np.minimum(n_odd, 4) + (np.diff(self.begins) // 2000 > n_odd)

        name = np.zeros(len(self.first), np.int64)
        for found in _NAMED.finditer(lower):
            name[np.searchsorted(self.first, found.start(), "right") - 1] = zlib.crc32(found[0])
        named, place = np.zeros(len(name), bool), np.arange(len(name)) - self.cuts[self.owner]
        for reach in range(1, _REACH + 1):
            named[reach:] |= (name[:-reach] > 0) & (place[reach:] >= reach)
        word, assigns = np.zeros(len(name) + len(texts) + 1, np.uint64), np.zeros(len(name) + len(texts) + 1, bool)
        told = np.zeros(len(name), np.uint64)
        for i in range(_TOLD):
            at = self.start + i
            told = told * np.uint64(0x100000001B3) + np.where(at < self.end, small[np.minimum(at, len(small) - 1)], 0).astype(np.uint64)
        word[self.row], assigns[self.row] = told, assigning[self.last - 1]
        few = [np.minimum(size // 4, 6), digits == size, 4 * digits // (size + 1), np.minimum(changes // 2, 4), np.minimum(np.bitwise_count(held | other) // 3, 5),
               assigns[self.row - 1], 2 * odd + named, 10 * (changes > 3) + about[self.owner]]
        many = [other, name.astype(np.uint64), word[self.row - 1], word[self.row + 1]]
        self.features = np.empty((len(few) + len(many), len(name)), np.int32)
        for i, value in enumerate(few):
            self.features[i] = value + _FEW * i
        for i, value in enumerate(many, len(few)):
            self.features[i] = _FEW * len(few) + mixed(value, i) % np.uint64(WEIGHTS - _FEW * len(few))
        self.features = self.features.T

    @staticmethod
    def _counts(there: np.ndarray) -> np.ndarray:
        """How many are true before each place."""
        return np.append(0, np.cumsum(there, dtype=np.int64))

    def tags(self, known: list[list[tuple[int, int, int]]]) -> np.ndarray:
        """The tags of the words if the spans ``known`` of each text are its secrets."""
        tags = np.zeros(len(self.first), np.int64)
        for begin, spans in zip(self.begins.tolist(), known):
            for start, _, end in spans:
                a, b = np.searchsorted(self.last, begin + start, "right"), np.searchsorted(self.first, begin + end)
                tags[a:b] = np.where((tags[a:b] > 0) | (np.arange(a, b) > a), np.maximum(tags[a:b], 1 + (np.arange(a, b) > a)), _BEGIN)
        return tags


def _examples(texts: list[bytes], known: list[list[tuple[int, int, int]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and tags of groups of words to learn from: in each text around a known secret, around an odd word and anywhere."""
    words = Words(texts)
    tags = words.tags(known)
    for text, first, last in zip(texts, words.cuts.tolist(), words.cuts[1:].tolist()):
        draw = zlib.crc32(text)
        odd = words.odd[slice(*np.searchsorted(words.odd, [first, last]))]
        for those in (np.flatnonzero(tags[first:last]) + first, odd, range(first, last)):
            if len(those):
                centre = int(those[draw % len(those)])
                group = slice(max(first, centre - _TRAINED // 2), min(last, centre + _TRAINED // 2))
                yield words.features[group], tags[group]


def made_up_examples(n: int = 600, seed: int = 3) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of words with secrets made up for training, in forms that the patterns do not list."""
    draw, texts, secrets = random.Random(seed), [], []
    letters = lambda k, of=string.ascii_letters + string.digits: "".join(draw.choices(of, k=k))
    phrase = lambda: "".join(letters(draw.randint(3, 8), string.ascii_lowercase).capitalize() for _ in range(draw.randint(3, 5))) + draw.choice(["", letters(2, string.digits), "!"])
    filler = lambda: " ".join(letters(draw.randint(2, 9), string.ascii_lowercase) for _ in range(4))
    for i in range(n):
        name, value = [
            (draw.choice(["passphrase is ", "Passphrase: ", "passcode -> ", "password is ", "credential "]), phrase()),
            (draw.choice(["Bearer ", "bearer ", "credential: "]), ".".join(letters(draw.randint(8, 20)) for _ in range(3))),
            (draw.choice(["", "key ", "with ", "use "]), letters(3, string.ascii_lowercase) + draw.choice("_-") + letters(draw.randint(20, 36))),
        ][i % 3]
        before = f"{filler()} {name}".encode()
        texts.append(before + f"{value} {filler()}".encode())
        secrets.append([(len(before), 0, len(before) + len(value))])
    words = Words(texts)
    tags = words.tags(secrets)
    return [(words.features[a:b], tags[a:b]) for a, b in zip(words.cuts, words.cuts[1:])]


class Tagger:
    """A linear-chain conditional random field over hashed features."""

    def __init__(self) -> None:
        self.weights, self.moves = np.zeros((WEIGHTS, 3)), np.zeros((3, 3))
        self.moves[_OUTSIDE, _INSIDE] = -50  # an inside needs a beginning

    def train(self, chains: list[tuple[np.ndarray, np.ndarray]], rounds: int = 120, rate: float = 0.1, decay: float = 1e-3) -> Tagger:
        """Gradient ascent (Adam) on the log likelihood of all chains at once, padded to equal length."""
        if not chains:
            return self
        n, longest, width = len(chains), max(len(t) for _, t in chains), chains[0][0].shape[1]
        features, tags, there = np.zeros((n, longest, width), int), np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for i, (f, t) in enumerate(chains):
            features[i, :len(t)], tags[i, :len(t)], there[i, :len(t)] = f, t, True
        true, used = np.eye(3)[tags] * there[..., None], features[there].ravel()
        true_moves = np.einsum("nti,ntj->ij", true[:, :-1], true[:, 1:])
        means = [[np.zeros_like(w), np.zeros_like(w)] for w in (self.weights, self.moves)]
        for step in range(1, rounds + 1):
            scores = sum(self.weights[f] for f in np.moveaxis(features, 2, 0))
            forward, back = np.zeros((n, longest, 3)), np.zeros((n, longest, 3))
            forward[:, 0] = scores[:, 0] + [0, 0, -50]
            for t in range(1, longest):
                forward[:, t] = np.where(there[:, t, None], scores[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + self.moves, axis=1), forward[:, t - 1])
            for t in range(longest - 2, -1, -1):
                back[:, t] = np.where(there[:, t + 1, None], np.logaddexp.reduce(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None], axis=2), 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            expected = np.exp(forward + back - total[:, None, None]) * there[..., None]
            pairs = np.exp(forward[:, :-1, :, None] + self.moves + (scores + back)[:, 1:, None] - total[:, None, None, None]) * there[:, 1:, None, None]
            missed = np.repeat((true - expected)[there], width, axis=0)
            slope = np.stack([np.bincount(used, m, WEIGHTS) for m in missed.T], axis=1)
            for values, gradient, (mean, square) in zip((self.weights, self.moves), (slope / n - decay * self.weights, (true_moves - pairs.sum(axis=(0, 1))) / n), means):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                values += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.moves[_OUTSIDE, _INSIDE] = -50
        return self

    def tag(self, scores: np.ndarray) -> list[int]:
        """The likeliest tags of neighbouring words, by Viterbi."""
        best, came = scores[0] + [0, 0, -50], []
        for score in scores[1:]:
            ways = best[:, None] + self.moves
            came.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + score
        tags = [int(best.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]

    def tag_texts(self, words: Words) -> np.ndarray:
        """The likeliest tags of all words of whole texts.

        Most words are outside a secret whatever their neighbours are: no move between tags
        can make up for their scores. They part a text into short runs, and the tags of a run
        do not depend on what is beyond them.
        """
        edges = np.ones(len(words.row) + len(words.cuts), bool)  # before, between and after the texts
        edges[words.row] = False
        scores = np.zeros((len(edges), 3))
        scores[words.row] = sum(np.take(self.weights, f, axis=0) for f in words.features.T)
        m, secret = self.moves, [_BEGIN, _INSIDE]
        before = min(0, (m[:, :1] - m[:, secret]).min())
        after = min(0, (m[_OUTSIDE, :2] - m[secret, :2]).min())
        # an inside that follows becomes a beginning
        begun = m[_OUTSIDE, _BEGIN] - m[secret, _INSIDE].max() + min(0, (m[_BEGIN] - m[_INSIDE]).min())
        after = np.minimum(after, begun + np.roll(scores[:, _BEGIN] - scores[:, _INSIDE], -1))
        outside = edges | (scores[:, _OUTSIDE] - scores[:, secret].max(axis=1) + before + after > 0)
        scores = np.where(outside[:, None], [0, -1e9, -1e9], scores)
        tags = np.full(len(scores), _OUTSIDE)
        turns = np.flatnonzero(outside[1:] != outside[:-1]) + 1
        for first, last in zip(turns[::2].tolist(), turns[1::2].tolist()):
            start, end = first - (not edges[first - 1]), last + (not edges[last])
            tags[start:end] = self.tag(scores[start:end])
        return tags[words.row]


def _learn(docs: DataFrame, most: int) -> Tagger:
    """A tagger that learned from made-up secrets and from ``most`` groups of words of the texts at most.

    Every text is searched for known secrets to learn from. Of the others, so many are
    drawn by hash that they give enough groups.
    """
    drawn_below = (1 << 32) * min(1.0, 4 * most / max(1, docs.count()))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = [(text, known_secrets(text)) for text in raw(batch.column(0))]
            texts = [(text, known) for text, known in texts if known or zlib.crc32(text) < drawn_below]
            rows = [(bool(tags.any()), features.ravel(), tags) for features, tags in _examples(*zip(*texts))] if texts else []
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.int32())))], ["holds", "features", "tags"])

    groups = docs.select("text").mapInArrow(draw, "holds boolean, features array<int>, tags array<int>")
    sample = top_per_key(groups, "holds", [F.xxhash64("features"), F.col("features"), F.col("tags")], most // 2).collect()
    drawn = [(np.array(r["features"]).reshape(len(r["tags"]), -1), np.array(r["tags"])) for r in sorted(sample, key=lambda r: (r["holds"], r["rank"]))]
    return Tagger().train(drawn + made_up_examples())


def find_secrets(docs: DataFrame, most_examples: int = 4000) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in characters, the end exclusive) in order.

    Spans of ``KINDS`` come from the patterns; those of kind ``TAGGED`` are the tagger's,
    where no pattern matches. It learns from made-up secrets and from ``most_examples``
    groups of neighbouring words at most, half with a known secret, drawn by hash; it then
    tags every word of every text. Null and empty texts have no spans, each row gives a
    row, and an empty table gives none.
    """
    tagger = _learn(docs, most_examples)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}))
        for batch in (part for whole in batches for part in slices(whole)):
            texts, out = raw(batch.column(1)), []
            words = Words(texts)
            tags = tagger.tag_texts(words)
            tagged = np.flatnonzero(tags)
            new: list[list[tuple[int, int]]] = [[] for _ in texts]
            for i, before in zip(tagged.tolist(), [-2, *tagged.tolist()]):
                text = int(words.owner[i])
                start, end = (int(at[i] - words.begins[text]) for at in (words.start, words.end))
                if tags[i] == _INSIDE and before == i - 1 and new[text]:
                    start = new[text].pop()[0]
                new[text].append((start, max(start, end)))
            for text, found in zip(texts, new):
                spans = known_secrets(text)
                spans = sorted(spans + [(a, len(KINDS), b) for a, b in found if a < b and not any(s < b and a < e for s, _, e in spans)])
                inner = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80) if spans else ()  # bytes that go on with a character
                place = lambda at, inner=inner: at - int(np.searchsorted(inner, at))
                out.append([{"kind": (*KINDS, TAGGED)[k], "start": place(a), "end": place(b)} for a, k, b in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kinds)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, spans {_SPANS}")
