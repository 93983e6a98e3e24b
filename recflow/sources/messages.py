"""The broker message envelope.

A message is ``topic, partition, offset, timestamp, key, value``. Jobs only
need the topic, the value decoded as UTF-8 text (invalid bytes become
U+FFFD, nothing is trimmed) and the broker timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])


def value_text(value: Column | str = "value") -> Column:
    """Message value bytes as UTF-8 text with invalid bytes replaced."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def decode_envelope(messages: DataFrame) -> DataFrame:
    """topic, decoded value text and broker timestamp; key, partition and offset dropped."""
    return messages.select(
        F.col("topic").cast("string").alias("topic"),
        value_text("value").alias("value"),
        F.col("timestamp"),
    )


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a message folder or file written in the envelope layout."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def message_stream(spark: SparkSession, path: str, *, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of envelope Parquet files.

    New files dropped into the folder are picked up by later micro-batches.
    ``file_glob`` keeps only matching file names (useful when the folder holds
    other tables).
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics, *,
                 starting_offsets: str = "earliest", fail_on_data_loss: bool = True,
                 extra_options: dict | None = None) -> DataFrame:
    """Streaming read of broker topics (needs the spark-sql-kafka package).

    Starts from the earliest offsets and fails if offsets were lost, unless
    told otherwise. Each route should subscribe to its own topic only.
    """
    topics = [topics] if isinstance(topics, str) else list(topics)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower()))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def message_table_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a message table given as a folder of files or as a single file.

    A file stream watches a folder; a single file is streamed by watching its
    folder with a filter on its name.
    """
    from recflow.sources.workspace import is_dir
    if is_dir(spark, path):
        return message_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return message_stream(spark, parent, file_glob=name, max_files_per_trigger=max_files_per_trigger)
