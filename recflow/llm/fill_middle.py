"""Fill-in-the-middle examples: texts cut at two line ends and put in another order.

A model that reads the end of a text before its middle learns to fill gaps. Each text
is cut into lines, and two cuts part them into prefix, middle and suffix. The text is
then written as prefix, suffix, middle ("psm") or suffix, prefix, middle ("spm"), each
piece after its mark. Cuts and order follow from a seed and the document's id alone,
so every run gives the same examples, however the rows are dealt out.

A batch of texts is cut at once: their lines become one array, each with its text's
number and its place there; the lines of a role are picked from that array, put back
into one list a text, and joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.tokens import slices

#: What stands before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
_SCHEMA = "doc_id long, text string, n long, form string, prefix_chars long, middle_chars long"


def _numbers(seed: int) -> list[Column]:
    """Four numbers below 2^32 for each document: parts of the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]


def rearrange(texts: pa.Array, numbers: list[np.ndarray], percent: int, suffix_first: int, marks: tuple[str, str, str] = MARKS) -> list[pa.Array]:
    """The new texts, and how many lines, which form, and how long a prefix and middle they have."""
    cuts, order = numbers[:2], numbers[2:]
    parts = pc.split_pattern(texts, "\n")
    sizes = pc.list_value_length(parts).to_numpy().astype(np.int64)
    lines, of = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    last = np.cumsum(sizes) - 1
    place = np.arange(len(lines)) - (last - sizes + 1)[of]
    lines = pc.binary_join_element_wise(lines, pc.if_else(pa.array(place < sizes[of] - 1), "\n", ""), "")
    n = sizes - (pc.binary_length(lines.take(pa.array(last))).to_numpy() == 0)  # nothing after the last line end

    cuts = [h % (n + 1) for h in cuts]
    role = (place >= np.minimum(*cuts)[of]).astype(np.int8) + (place >= np.maximum(*cuts)[of])
    pieces = []
    for r in range(3):
        chosen = role == r
        ends = np.cumsum(np.bincount(of[chosen], minlength=len(texts)), dtype=np.int32)
        rebuilt = pa.ListArray.from_arrays(pa.array(np.concatenate([np.zeros(1, np.int32), ends])), lines.filter(pa.array(chosen)))
        pieces.append(pc.binary_join(rebuilt, ""))
    prefix, middle, suffix = pieces

    plain = (pc.binary_length(texts).to_numpy() == 0) | (order[0] % 100 >= percent)
    for mark in marks:
        plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    first = order[1] % 100 < suffix_first
    form = pa.array(np.where(plain, "plain", np.where(first, "spm", "psm")).tolist(), pa.string())
    psm = pc.binary_join_element_wise(marks[0], prefix, marks[1], suffix, marks[2], middle, "")
    spm = pc.binary_join_element_wise(marks[1], suffix, marks[0], prefix, marks[2], middle, "")
    out = pc.if_else(pa.array(plain), texts, pc.if_else(pa.array(first), spm, psm))
    lengths = [pc.if_else(pa.array(plain), None, pc.utf8_length(p)).cast(pa.int64()) for p in (prefix, middle)]
    return [out, pa.array(n), form, *lengths]


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """``doc_id``, the new ``text``, its number of lines ``n``, ``form``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the texts are rearranged, ``suffix_first`` percent of these as "spm".
    The others stay as they are, form "plain" and null lengths, and so do empty texts
    and texts that hold a mark already. A null text is empty, a null id counts as an
    empty one, each row gives a row, and other columns do not matter. A mark's first
    character may stand nowhere else in the marks: a text could otherwise make up a mark
    together with one beside it.
    """
    if any(a[:1] in b[1:] for a in marks for b in marks):
        raise ValueError(f"marks could overlap: {marks}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            numbers = [batch.column(i).to_numpy() for i in range(2, 6)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *rearrange(batch.column(1), numbers, percent, suffix_first, marks)],
                                             ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), *_numbers(seed)).mapInArrow(run, _SCHEMA)


def restored(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text as it was before ``fill_in_middle``."""
    piece = F.split(text, "|".join(re.escape(mark) for mark in marks))
    return F.when(form == "psm", F.concat(piece[1], piece[3], piece[2])).when(form == "spm", F.concat(piece[2], piece[3], piece[1])).otherwise(text)
