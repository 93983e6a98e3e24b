"""Streaming routes: messages in, one append-only event table per topic out.

Each route filters its topic, parses the payload and appends to its own
table with its own checkpoint, using the same transform as batch routing
(``operators.routing.route``). The stream is stateless: no watermark, no
deduplication, so late and repeated messages are appended like any other.
The file sink commits each micro-batch to its ``_spark_metadata`` log
together with the checkpoint, so a restart from the checkpoint neither
loses nor repeats rows.

Sources: a Kafka topic per route, or a folder of envelope Parquet files
(the same ``topic, value, timestamp`` shape). With the file source the
topic filter is pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recflow.operators.routing import TOPICS, TopicSpec, route, with_event_date

# Micro-batch interval of the always-on routes.
DEFAULT_TRIGGER = "10 seconds"


def start_route(source: DataFrame, spec: TopicSpec, table_path: str, checkpoint: str, *,
                trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                fmt: str = "parquet", query_name: str | None = None,
                partition_by_date: bool = False) -> StreamingQuery:
    """Start one route; returns the running query.

    ``available_now`` processes everything present and then stops, in as
    many micro-batches as the source's limits ask for; otherwise the query
    runs on a processing-time ``trigger``. ``partition_by_date`` lays the
    table out by ``event_date`` (see ``routing.with_event_date``).
    """
    rows = route(source, spec)
    writer = rows.writeStream
    if partition_by_date:
        writer = with_event_date(rows).writeStream.partitionBy("event_date")
    writer = (writer
              .format(fmt)
              .outputMode("append")
              .option("checkpointLocation", checkpoint)
              .option("path", table_path))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def _wait_for_all(queries: list[StreamingQuery], until_ended: bool) -> None:
    """Return once every query has caught up; raise as soon as one fails."""
    pool = ThreadPoolExecutor(max(1, len(queries)))
    try:
        waits = [pool.submit(q.awaitTermination if until_ended else q.processAllAvailable) for q in queries]
        for done in as_completed(waits):
            done.result()
    finally:
        pool.shutdown(wait=False)


def run_routes(spark: SparkSession, source_for: Callable[[TopicSpec], DataFrame], tables_root: str,
               checkpoints_root: str, specs=TOPICS, *, trigger: str | None = DEFAULT_TRIGGER,
               until_caught_up: bool = True, available_now: bool = False,
               fmt: str = "parquet") -> dict:
    """Run several routes together; each appends to ``tables_root/<table>``.

    ``source_for(spec)`` gives each route its own source (for Kafka, a
    subscription to that topic only). With ``until_caught_up`` the routes
    stop once all input present at the start is processed; otherwise they
    run until any one ends (or the caller is interrupted), and then the
    rest are stopped. Returns the table paths by table name.
    """
    queries, paths = [], {}
    if not (available_now or until_caught_up):
        # Queries that ended earlier in this session must not count as "one ended".
        spark.streams.resetTerminated()
    try:
        for spec in specs:
            path = f"{tables_root.rstrip('/')}/{spec.table}"
            ckpt = f"{checkpoints_root.rstrip('/')}/{spec.topic}"
            queries.append(start_route(source_for(spec), spec, path, ckpt, trigger=trigger,
                                       available_now=available_now, fmt=fmt))
            paths[spec.table] = path
        if available_now or until_caught_up:
            _wait_for_all(queries, available_now)
        else:
            spark.streams.awaitAnyTermination()
        for q in queries:
            if q.exception() is not None:
                raise q.exception()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return paths
