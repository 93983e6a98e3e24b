"""Clean ids, event-time parsing, rounding and labels on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from recflow.functions.formatting import UNKNOWN_TITLE, digest_entry, round2, title_or_label, title_or_unknown
from recflow.functions.ids import clean_id, is_clean_id
from recflow.functions.times import format_utc_seconds, is_event_time, parse_event_time


def test_clean_ids(spark):
    rows = [("7",), ("007",), (" 7 ",), ("7.9",), ("1e2",), ("abc",), ("",), ("3000000000",), (None,),
            ("2147483647",), ("2147483648",), ("-7",), ("+7",), ("\t7",), ("12345678901",)]
    df = spark.createDataFrame(rows, "s string")
    got = [(r.s, r.v, r.ok) for r in df.select("s", clean_id("s").alias("v"), is_clean_id("s").alias("ok")).collect()]
    expected = {"7": 7, "007": 7, " 7 ": 7, "2147483647": 2147483647}
    for s, v, ok in got:
        assert v == expected.get(s), s
        assert ok == (s in expected), s


def test_event_time_forms(spark):
    utc = dt.timezone.utc
    cases = {
        "2024-01-01T10:00:00Z": dt.datetime(2024, 1, 1, 10, tzinfo=utc),
        "2024-01-01 10:00:00": dt.datetime(2024, 1, 1, 10, tzinfo=utc),
        "2024-01-01T10:00:00+02:00": dt.datetime(2024, 1, 1, 8, tzinfo=utc),
        "2024-01-01 10:00:00-05:00": dt.datetime(2024, 1, 1, 15, tzinfo=utc),
        "2024-01-01T10:00:00.250Z": dt.datetime(2024, 1, 1, 10, 0, 0, 250000, tzinfo=utc),
        "junk": None, "yesterday": None, "N/A": None, "": None, "2024-01-05": None,
        "2024-02-30T10:00:00Z": None, "2021-05-04": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    out = df.select("s", F.unix_micros(parse_event_time("s")).alias("us"), is_event_time("s").alias("form")).collect()
    for r in out:
        want = cases.get(r.s)
        got = None if r.us is None else dt.datetime(1970, 1, 1, tzinfo=utc) + dt.timedelta(microseconds=r.us)
        assert got == want, r.s
    assert [r.form for r in out if r.s == "2024-02-30T10:00:00Z"] == [True]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-01-01 10:00:00",)], "s string")
        r = df.select(F.unix_seconds(parse_event_time("s")).alias("t"),
                      format_utc_seconds(parse_event_time("s")).alias("f")).first()
        assert r.t == int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp())
        assert r.f == "2024-01-01T10:00:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (-0.125,), (None,)], "x double")
    assert [r.r for r in df.select(round2("x").alias("r")).collect()] == [0.13, 2.68, -0.13, None]


def test_labels_and_digest(spark):
    df = spark.createDataFrame([(9, None, 0.4349), (12, "T", -0.5)], "id int, title string, s float")
    r = df.select(title_or_label("title", "id").alias("a"), title_or_unknown("title").alias("b"),
                  digest_entry("id", "s").alias("c")).collect()
    assert r[0].a == "Movie 9" and r[0].b == UNKNOWN_TITLE and r[0].c == "Movie 9 (0.43)"
    assert r[1].a == "T" and r[1].b == "T" and r[1].c == "Movie 12 (-0.50)"


def _clean_id_rule(s):
    if s is None:
        return None
    t = s.strip(" ")
    if 1 <= len(t) <= 10 and all(c in "0123456789" for c in t) and int(t) <= 2147483647:
        return int(t)
    return None


def test_clean_id_matches_rule_on_random_text(spark):
    from hypothesis import given, settings, strategies as st
    alphabet = st.sampled_from(list("0123456789 .e-+a\t٣"))
    texts = st.one_of(st.none(), st.text(alphabet, max_size=13))
    seen = []

    @settings(max_examples=300, deadline=None)
    @given(texts)
    def collect(s):
        seen.append(s)

    collect()
    df = spark.createDataFrame([(s,) for s in seen], "s string")
    for r in df.select("s", clean_id("s").alias("v")).collect():
        assert r.v == _clean_id_rule(r.s), repr(r.s)


def _event_time_rule(s):
    import datetime as dt
    import re
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", s)
    if not m:
        return None
    y, mo, d, h, mi, se, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se),
                        int((frac or ".0")[1:7].ljust(6, "0")), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def test_event_time_matches_rule_on_generated_text(spark):
    from hypothesis import given, settings, strategies as st
    two = st.integers(0, 99).map(lambda v: f"{v:02d}")
    text = st.builds(
        lambda y, mo, d, sep, h, mi, se, frac, zone: f"{y:04d}-{mo}-{d}{sep}{h}:{mi}:{se}{frac}{zone}",
        st.integers(1990, 2030), st.sampled_from(["01", "02", "06", "12", "13"]), st.sampled_from(["01", "15", "29", "30", "31"]),
        st.sampled_from(["T", " "]), st.sampled_from(["00", "09", "23", "24"]), two.filter(lambda v: v < "60"),
        two.filter(lambda v: v < "60"), st.sampled_from(["", ".5", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+02:00", "-05:30", "+14:00"]))
    seen = []

    @settings(max_examples=300, deadline=None)
    @given(text)
    def collect(s):
        seen.append(s)

    collect()
    df = spark.createDataFrame([(s,) for s in seen], "s string")
    for r in df.select("s", F.unix_micros(parse_event_time("s")).alias("us")).collect():
        assert r.us == _event_time_rule(r.s), r.s
