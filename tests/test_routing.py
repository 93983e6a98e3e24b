"""Routing dirty messages: nothing raises, every row is kept, payloads follow JSON rules."""

import datetime as dt

from pyspark.sql import functions as F

from recflow.operators.quality import event_quality
from recflow.operators.routing import LIKES, REVIEWS, WATCHES, encode_events, route
from recflow.sources.messages import ENVELOPE_SCHEMA, decode_envelope

T0 = dt.datetime(2024, 1, 5, 10, 0, tzinfo=dt.timezone.utc)


def _messages(spark, values, topic="movie-stream"):
    rows = [(topic, 0, i, T0, None, None if v is None else bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_dirty_values_keep_rows(spark):
    # Made-up messages, deliberately malformed for the test.
    values = [
        b'{"user_id": "1", "movie_id": "2", "watch_time": "2024-01-05T10:00:00Z"}',
        b'{"user_id": 1001, "movie_id": " 7 ", "watch_time": "2024-01-05 10:00:00", "device": "tv"}',
        b'{"user_id": "1", "movie_id": "2"',
        b'',
        None,
        b'ping',
        b'{"User_id": "3", "movie_id": null}',
        b'[{"user_id": "9"}]',
        b'{"user_id": "4", "movie_id": "5", "watch_time": "2024-01-05T12:00:00+02:00"}',
    ]
    out = route(_messages(spark, values), WATCHES).collect()
    assert len(out) == len(values)
    by_id = [(r.user_id, r.movie_id, r.watch_time) for r in out]
    assert ("1", "2", "2024-01-05T10:00:00Z") in by_id
    assert ("1001", " 7 ", "2024-01-05 10:00:00") in by_id
    assert by_id.count((None, None, None)) == 6
    times = {r.user_id: r.event_time for r in out if r.user_id in ("1", "1001", "4")}
    assert times["1"] == times["1001"] and times["4"] == times["1"]


def test_other_topics_are_ignored(spark):
    msgs = _messages(spark, [b'{"user_id": "1", "movie_id": "2", "liked_at": "2024-01-05T10:00:00Z"}'], "movie-likes")
    assert route(msgs, WATCHES).count() == 0
    liked = route(msgs, LIKES).first()
    assert liked.movie_id == "2" and liked.event_time is not None


def test_review_text_escapes_and_bad_bytes(spark):
    # Made-up review payloads: escapes, emoji, and Latin-1 bytes that are not UTF-8.
    vals = ['{"user_id": "1", "movie_id": "2", "text": "caf\\u00e9 \\"ok\\"\\n", "reviewed_at": "2024-01-05T10:00:00Z"}'.encode(),
            '{"user_id": "1", "movie_id": "3", "text": "🎬 gut", "reviewed_at": "x"}'.encode(),
            b'{"user_id": "1", "movie_id": "4", "text": "caf\xe9", "reviewed_at": "2024-01-05T10:00:00Z"}']
    out = {r.movie_id: r for r in route(_messages(spark, vals, "movie-reviews"), REVIEWS).collect()}
    assert out["2"].text == 'café "ok"\n'
    assert out["3"].text == "🎬 gut" and out["3"].event_time is None
    assert out["4"].text == "caf�"


def test_decode_envelope(spark):
    msgs = _messages(spark, [b"ok", b"", None, b"\xff\xfeA"])
    got = [r.value for r in decode_envelope(msgs).orderBy(F.col("timestamp")).collect()]
    assert sorted(got, key=repr) == sorted(["ok", "", None, "��A"], key=repr)
    assert decode_envelope(msgs).columns == ["topic", "value", "timestamp"]


def test_encode_round_trip(spark):
    values = [b'{"user_id": "1", "movie_id": "007", "watch_time": "2024-01-05T10:00:00.9+02:00"}',
              b'not json', b'{"user_id": "\xc3\xa9", "movie_id": "2", "watch_time": "2024-01-05 10:00:00"}']
    routed = route(_messages(spark, values), WATCHES)
    encoded = encode_events(routed)
    texts = sorted(bytes(r.value).decode("utf-8") for r in encoded.collect())
    assert "{}" in texts
    assert '{"user_id":"1","movie_id":"007","watch_time":"2024-01-05T08:00:00Z"}' in texts
    assert '{"user_id":"é","movie_id":"2","watch_time":"2024-01-05T10:00:00Z"}' in texts
    assert all(r.topic == "movie-stream" and r.key is None for r in encoded.collect())
    again = route(encoded.select(F.col("topic"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                                 F.lit(T0).alias("timestamp"), "key", "value"), WATCHES)
    a = sorted((r.user_id, r.movie_id, r.event_time) for r in routed.collect() if r.user_id)
    b = sorted((r.user_id, r.movie_id, r.event_time) for r in again.collect() if r.user_id)
    assert [(x[0], x[1]) for x in a] == [(x[0], x[1]) for x in b]
    assert all(abs((x[2] - y[2]).total_seconds()) < 1 for x, y in zip(a, b))


def test_event_quality_counts(spark):
    vals = [b'{"user_id": "1", "movie_id": "2", "watch_time": "2024-01-05T10:00:00Z"}',
            b'{"user_id": "x", "movie_id": "2", "watch_time": "N/A"}', b'', None, b'ping']
    msgs = _messages(spark, vals).unionByName(_messages(spark, [b'{"a": 1}'], "app-errors"))
    out = {r.topic: r for r in event_quality(msgs).collect()}
    w = out["movie-stream"]
    assert (w.messages, w.routed, w.unreadable, w.bad_user_id, w.bad_movie_id, w.bad_time) == (5, True, 3, 4, 3, 4)
    e = out["app-errors"]
    assert (e.messages, e.routed, e.unreadable, e.bad_user_id, e.bad_movie_id, e.bad_time) == (1, False, 0, None, None, None)


def test_engagement_from_messages_equals_table_counts(spark):
    from recflow.operators.interactions import engagement_by_movie, engagement_from_messages
    vals = [b'{"user_id": "1", "movie_id": "7"}', b'{"movie_id": "007"}', b'bad', b'{"movie_id": "x"}']
    msgs = (_messages(spark, vals).unionByName(_messages(spark, vals[:2], "movie-likes"))
            .unionByName(_messages(spark, vals[1:2], "movie-reviews")).unionByName(_messages(spark, vals, "app-errors")))
    a = sorted(tuple(r) for r in engagement_from_messages(msgs).collect())
    b = sorted(tuple(r) for r in engagement_by_movie(route(msgs, WATCHES), route(msgs, LIKES), route(msgs, REVIEWS)).collect())
    assert a == b == [(7, 2, 2, 1)]
