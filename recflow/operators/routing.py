"""Routing broker messages into typed event tables.

Each routed topic has a spec: its payload fields (all text) and the field
holding the event time. One transform serves batch and streaming alike:
keep the topic's messages, decode the value as UTF-8, parse it as a JSON
object with the topic's fields, flatten the payload, keep the broker time as
``kafka_timestamp`` and add ``event_time`` parsed from the time field.

Parsing follows JSON rules with fixed field names: fields match by exact,
case-sensitive name; a number becomes its JSON text; a missing field is
null; extra fields are ignored; a null, empty or unparsable value nulls
every payload field but keeps the row. Nothing is deduplicated: copies and
late messages are appended like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recflow.functions.payloads import one_object
from recflow.functions.times import format_utc_seconds, parse_event_time
from recflow.sources.messages import value_text


@dataclass(frozen=True)
class TopicSpec:
    topic: str
    table: str
    fields: tuple
    time_field: str | None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f, T.StringType(), True) for f in self.fields])

    @property
    def columns(self) -> list:
        cols = list(self.fields) + ["kafka_timestamp"]
        return cols + (["event_time"] if self.time_field else [])


# The three routed topics: topic name, event table, payload fields, time field.
WATCHES = TopicSpec("movie-stream", "stream_watches", ("user_id", "movie_id", "watch_time"), "watch_time")
LIKES = TopicSpec("movie-likes", "stream_likes", ("user_id", "movie_id", "liked_at"), "liked_at")
REVIEWS = TopicSpec("movie-reviews", "stream_reviews", ("user_id", "movie_id", "text", "reviewed_at"), "reviewed_at")

TOPICS = (WATCHES, LIKES, REVIEWS)
BY_TOPIC = {s.topic: s for s in TOPICS}
BY_TABLE = {s.table: s for s in TOPICS}


def select_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of exactly one topic (pushed down to the scan as a filter)."""
    return messages.where(F.col("topic") == F.lit(topic))


def parse_payload(messages: DataFrame, spec: TopicSpec) -> DataFrame:
    """Payload fields, broker time and event time of already-selected messages.

    A value that is not exactly one JSON object gives null fields, and so does a
    missing field. The parsed value passes through a generator, which keeps later
    filters on the fields from being pushed beneath the parse; they would parse
    every value once per filter term.
    """
    parsed = messages.select(F.explode(F.array(one_object(value_text("value"), spec.fields))).alias("found"), F.col("timestamp").alias("kafka_timestamp"))
    parsed = parsed.select(*(F.when(F.size("found") == 1, F.col("found")[0][f]).alias(f) for f in spec.fields), "kafka_timestamp")
    if spec.time_field:
        parsed = parsed.withColumn("event_time", parse_event_time(spec.time_field))
    return parsed


def route(messages: DataFrame, spec: TopicSpec) -> DataFrame:
    """The event-table rows for one topic, from raw messages (batch or stream)."""
    return parse_payload(select_topic(messages, spec.topic), spec)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC calendar day of ``event_time``, as a partition key.

    A table partitioned by it lets time-bounded reports (trending periods, a
    window of history) read only the days they ask for. Rows without an
    event time fall in the null partition.
    """
    day = F.to_date(F.to_utc_timestamp("event_time", F.current_timezone()))
    return events.withColumn("event_date", day)


def encode_events(events: DataFrame, spec: TopicSpec = WATCHES) -> DataFrame:
    """Publishable messages from an event table: topic, null key, JSON value bytes.

    The value is one compact JSON object with the payload fields in order, ids
    as JSON strings and the time field rendered from ``event_time`` in UTC to
    whole seconds. Null fields are left out, so a row without payload gives
    '{}'. Routing the result again returns the same ids and event time.
    """
    fields = []
    for f in spec.fields:
        if f == spec.time_field and "event_time" in events.columns:
            fields.append(format_utc_seconds("event_time").alias(f))
        else:
            fields.append(F.col(f).alias(f))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return events.select(
        F.lit(spec.topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )
