"""Files of token ids in the fewest bits that the vocabulary needs.

A file holds documents in order. Ids stand one after another, each in the same
number of bits, lowest bit first, in blocks of ``BLOCK`` ids. An index at the end
has the byte offset of every block and the id and length of every document, so
numpy can unpack any range without reading what comes before it.

    magic | blocks | block offsets u8 | doc ids i8 | null flags u1 | lengths u8 | trailer
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recflow.llm.common import stored
from recflow.llm.tokens import encoder, slices
from recflow.sources.workspace import fresh_dir

MAGIC = b"TOKBITS1"
BLOCK = 1 << 16
_TRAILER = struct.Struct("<IQQQ8s")  # bits, blocks, documents, ids, magic
_AT_ONCE = 1 << 21


def packed(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits, dtype=np.uint32)).astype(np.uint8) & 1, bitorder="little").tobytes()


def unpacked(data: bytes, bits: int, n: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype("<u4")
    places = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return (places.astype("<u4") << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype="<u4")


class Writer:
    def __init__(self, out, bits: int) -> None:
        self.out, self.bits, self.rest = out, bits, np.empty(0, "<u4")
        self.offsets: list[int] = []
        self.doc_ids: list[int | None] = []
        self.lengths: list[int] = []
        self.at = out.write(MAGIC)

    def add(self, doc_ids: list[int | None], texts: list[bytes]) -> None:
        self.doc_ids += doc_ids
        self.lengths += [len(t) // 4 for t in texts]
        ids = np.concatenate([self.rest, np.frombuffer(b"".join(texts), "<u4")])
        full = len(ids) // BLOCK * BLOCK
        for first in range(0, full, BLOCK):
            self._block(ids[first:first + BLOCK])
        self.rest = ids[full:]

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.at)
        self.at += self.out.write(packed(ids, self.bits))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        for values, kind in ((self.offsets, "<u8"), ([d or 0 for d in self.doc_ids], "<i8"), ([d is None for d in self.doc_ids], "u1"), (self.lengths, "<u8")):
            self.out.write(np.array(values, kind).tobytes())
        self.out.write(_TRAILER.pack(self.bits, len(self.offsets), len(self.lengths), sum(self.lengths), MAGIC))


class Reader:
    def __init__(self, source) -> None:
        self.source = source
        source.seek(source.size() - _TRAILER.size)
        self.bits, blocks, docs, self.n_ids, magic = _TRAILER.unpack(source.read(_TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        self.index = source.size() - _TRAILER.size - 8 * blocks - 17 * docs
        source.seek(self.index)
        self.offsets, self.doc_ids, self.null, self.lengths = (np.frombuffer(source.read(n * int(kind[-1])), kind) for n, kind in ((blocks, "<u8"), (docs, "<i8"), (docs, "u1"), (docs, "<u8")))

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from place ``first`` up to, without, ``last``."""
        if first >= last:
            return np.empty(0, "<u4")
        low, high = first // BLOCK, (last - 1) // BLOCK
        start, stop = int(self.offsets[low]), int(self.offsets[high + 1]) if high + 1 < len(self.offsets) else self.index
        self.source.seek(start)
        whole = unpacked(self.source.read(stop - start), self.bits, min(self.n_ids, (high + 1) * BLOCK) - low * BLOCK)
        return whole[first - low * BLOCK:last - low * BLOCK]


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Write the ids of ``docs`` in order of ``doc_id`` and return the list of files.

    Each task writes one file under a name of its own in the session's shared
    folder; the list names those of the tasks that finished, so a task that runs
    again leaves a file that nothing refers to. ``start`` counts the ids in the
    files before. Null ids come first and repeated ids lie side by side; a null
    text is ``end_id`` alone.
    """
    folder, end = fresh_dir(docs.sparkSession, "token-files"), end_id.to_bytes(4, "little")
    folder = folder if "://" in folder or not folder.startswith("file:") else "file://" + folder[5:]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        coder, writer, name = encoder(vocabulary), None, f"{uuid.uuid4().hex}.bin"
        for batch in (part for whole in batches for part in slices(whole)):
            if writer is None:
                store.create_dir(top)
                out = store.open_output_stream(f"{top}/{name}")
                writer = Writer(out, max(1, (coder.size - 1).bit_length()))
            writer.add(batch.column(0).to_pylist(), [ids + end for ids in coder.encode([t or "" for t in batch.column(1).to_pylist()])])
        if writer:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [f"{folder}/{name}"], "n_ids": pa.array([sum(writer.lengths)], pa.int64())})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "part int, file string, n_ids long"), "token-file-list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the files: its place among all ids, length, and the checksum of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["file"])
            with store.open_input_file(path) as source:
                reader = Reader(source)
                ends = np.cumsum(reader.lengths.astype(np.int64))
                first = 0
                while first < len(ends):  # whole documents, as many as fit in memory at once
                    began = int(ends[first - 1]) if first else 0
                    last = max(first + 1, int(np.searchsorted(ends, began + _AT_ONCE)))
                    ids, cuts = reader.ids(began, int(ends[last - 1])), np.concatenate([[0], ends[first:last] - began])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(reader.doc_ids[first:last], mask=reader.null[first:last].astype(bool)), pa.array(cuts[:-1] + began + row["start"]), pa.array(np.diff(cuts)),
                        pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                    first = last

    return files.select("file", "start").repartition("file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
