"""Token ids of whole texts from a public byte-level BPE vocabulary.

Such a vocabulary joins the blank before a word to the word, and no token spans
two words or a single line end. So each distinct word is encoded once in a worker,
and a text's ids are the joined ids of its words. Texts with other runs of white space
are encoded whole. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words whose ids a worker keeps, about 150 MB.
WORDS_KEPT = 600_000
#: Letters of western Europe, and words of them with marks behind. The usual pattern of byte-level vocabularies
#: splits these words in no other places than between letters and marks, and after a line end.
_LETTERS = "".join(chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha())
_PLAIN = re.compile(rf"(\n?)([A-Za-z{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class _Words(dict[str, bytes]):
    """The ids of words that follow a blank, or begin with a line end. A new word is encoded when it is asked for."""

    def __init__(self, encode: Callable[[str], bytes], earlier: dict[str, bytes]) -> None:
        self.encode, self.earlier = encode, earlier

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        self[word] = ids = self.encode(word) if ids is None else ids
        return ids


class Encoder:
    """Encodes texts, and remembers the words that came up lately.

    With ``plain_marks``, a text that spells out a special token, such as an end mark, gets
    the ids of those characters and not the token's.
    """

    def __init__(self, path: str, plain_marks: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_marks
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        splits = self.tokenizer.pre_tokenizer and json.loads(self.tokenizer.pre_tokenizer.__getstate__())
        self.usual = not self.tokenizer.normalizer and splits == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        written = lambda c: ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0]
        self.letters, self.blank, self.line_end = {ord(c): written(c) for c in _LETTERS}, written(" "), written("\n")
        self.model, self.token = self.tokenizer.model, [i.to_bytes(4, "little") for i in range(self.size)]
        self.words = _Words(self._word, {})

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part(self, written: str) -> bytes:
        """The ids of what no pattern splits, written with one character for each byte."""
        return b"".join([self.token[t.id] for t in self.model.tokenize(written)])

    def _word(self, word: str) -> bytes:
        plain = self.usual and _PLAIN.fullmatch(word)
        if plain:  # the search for places to split takes longest, and here they are known
            line_end, letters, marks = plain.groups()
            if marks and not line_end:
                return self.words[letters] + self._part(marks)
            letters = letters if letters.isascii() else letters.translate(self.letters)
            return self._part(self.line_end) + self._part(letters) + self._part(marks) if line_end else self._part(self.blank + letters)
        if not word or word[-1].isspace() or (word[0] != "\n" and word[0].isspace()):
            raise KeyError(word)  # next to other white space a blank may join another token
        return self._whole([word if word[0] == "\n" else " " + word])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.words) > WORDS_KEPT // 2:  # words that do not come up again until the next time go
            self.words.earlier = {}
            self.words = _Words(self._word, self.words)
        split = [text.replace("\n", " \n").replace("\n \n", "\n\n").split(" ") for text in texts]
        out = []
        for text, parts, head in zip(texts, split, self._whole([parts[0] for parts in split])):
            try:
                out.append(self._whole([text])[0] if parts[0][-1:].isspace() else head + b"".join(map(self.words.__getitem__, parts[1:])))
            except KeyError:
                out.append(self._whole([text])[0])
        return out


@lru_cache(maxsize=1)
def encoder(path: str, plain_marks: bool = False) -> Encoder:
    return Encoder(path, plain_marks)


def slices(batch: pa.RecordBatch, texts: int = 256, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of an Arrow batch with at most so many rows and bytes in its text columns.

    A longer text is a part of its own, so memory follows the longest text,
    however many long ones come together.
    """
    lengths = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            lengths += pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths)
    first = 0
    while first < batch.num_rows:
        fits = int(np.searchsorted(ends, size + (ends[first - 1] if first else 0), "right"))
        last = max(first + 1, min(first + texts, fits))
        yield batch.slice(first, last - first)
        first = last
