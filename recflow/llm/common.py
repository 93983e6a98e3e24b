"""What the text operators share: work tables, bound expressions, raw text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recflow.sources.workspace import fresh_dir

#: What separates words: blank, tab, line ends, vertical tab and form feed.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared work folder and read back.

    It cuts the lineage, survives lost executors, and lets Spark see the real
    size of the table when it plans a join with it.
    """
    path = fresh_dir(df.sparkSession, name) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class WorkTables:
    """Stored tables that are needed only until a result is written; leaving the block removes them."""

    def __init__(self) -> None:
        self.made: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> WorkTables:
        return self

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(df.sparkSession, name)
        self.made.append((df.sparkSession, path))
        df.write.parquet(f"{path}/rows")
        return df.sparkSession.read.schema(df.schema).parquet(f"{path}/rows")

    def __exit__(self, *_) -> None:
        for spark, path in self.made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 2000) -> Iterator[None]:
    """Python workers get at most so many rows at once in the jobs of this block.

    Spark holds a batch several times on its way to a worker, which counts for long texts.
    The session's own number of rows is back after the block.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(int(before) if 0 < int(before) < rows else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark remove the shuffle files of finished steps now.

    Spark keeps them until its driver collects the plans that made them, which may be long after.
    """
    spark.sparkContext._jvm.System.gc()


#: Ids fall on so many bits of ``with_ids_of``: a table of 4 MB, whatever the data.
ID_BITS = 1 << 25


def _bits_of(ids: Column, chosen: DataFrame) -> DataFrame:
    """The bits that the ids of ``chosen`` set, in rows of a few kilobytes: ``bucket`` and ``bits``."""
    place = F.pmod(F.xxhash64(ids), F.lit(ID_BITS)) + 1
    bits = chosen.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("at"))
    return bits.groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits"))


def _where_held(rows: DataFrame, ids: Column, bits: DataFrame, how: str) -> tuple[DataFrame, Column]:
    """``rows`` joined with the bitmap, and whether the bit of a row's id is set."""
    place = F.pmod(F.xxhash64(ids), F.lit(ID_BITS)) + 1
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("bucket"), how), F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))


def with_ids_of(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not in ``chosen``, before a join with it.

    The join then shuffles few texts that it would drop. Chosen ids set bits of a
    bitmap of fixed size, which is broadcast; a row stays if its bit is set. So no
    chosen row is lost, and the more ids are chosen, the more others stay too.
    """
    joined, held = _where_held(rows, F.col("doc_id"), _bits_of(F.col("doc_id"), chosen), "inner")
    return joined.where(held).select(*(rows[c] for c in rows.columns))


def parted_by_ids(rows: DataFrame, ids: str, chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``ids`` are in ``chosen``, with a few more, and the others.

    For a left join with ``chosen`` that only the first part needs to be shuffled for.
    """
    joined, held = _where_held(rows, F.col(ids), _bits_of(F.col(ids), chosen), "left")
    return tuple(joined.where(side).drop("bucket", "bits") for side in (held, ~held))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once for each row."""
    return F.transform(F.array(value), use)[0]


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.char_length(text) - F.char_length(F.translate(text, chars, ""))


def raw(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null is empty. Bytes split on the same white space as ``WORD``."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()
