"""Message quality report: dirty input is counted, never raised.

Per topic: messages, whether the topic is routed, unreadable values (null,
empty, or not a JSON object after UTF-8 decoding), and for routed topics
the messages whose user id, movie id or event time is bad. All counts come
from one aggregation over the messages, grouped by topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recflow.functions.payloads import one_object
from recflow.functions.ids import is_clean_id
from recflow.functions.times import is_event_time
from recflow.operators.routing import TOPICS
from recflow.sources.messages import value_text


def _all_fields() -> list:
    seen = []
    for spec in TOPICS:
        for f in spec.fields:
            if f not in seen:
                seen.append(f)
    return seen


def event_quality(messages: DataFrame) -> DataFrame:
    fields = _all_fields()
    text = value_text("value")
    routed = F.col("topic").isin([s.topic for s in TOPICS])
    time_field = F.lit(None).cast("string")
    for spec in reversed(TOPICS):
        time_field = F.when(F.col("topic") == spec.topic, F.col(f"p.{spec.time_field}")).otherwise(time_field)
    decoded = messages.select(
        "topic",
        F.explode(F.array(one_object(text, fields))).alias("found"),
    ).select(
        "topic",
        F.when(F.size("found") == 1, F.col("found")[0]).alias("p"),
    ).select(
        "topic",
        routed.alias("routed"),
        F.col("p").isNull().alias("unreadable"),
        (~is_clean_id("p.user_id")).alias("bad_user"),
        (~is_clean_id("p.movie_id")).alias("bad_movie"),
        (~is_event_time(time_field)).alias("bad_time"),
    )

    def routed_count(flag: str):
        return F.when(F.first("routed"), F.count_if(F.col(flag) & F.col("routed")))

    return decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.first("routed").alias("routed"),
        F.count_if("unreadable").alias("unreadable"),
        routed_count("bad_user").alias("bad_user_id"),
        routed_count("bad_movie").alias("bad_movie_id"),
        routed_count("bad_time").alias("bad_time"),
    )
