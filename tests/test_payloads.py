import pytest
from pyspark.sql import functions as F

from recflow.functions.ids import clean_id
from recflow.functions.payloads import one_object
from recflow.functions.times import parse_event_time


@pytest.mark.parametrize("value,found", [
    ('{"a": "1"}', "1"), (' {"a": 1} ', "1"), ('{"a": "1"} trailing', None), ('{"a": "1"}{"a": "2"}', None), ('{"a": "1"},{"a": "2"}', None),
    ("{'a': '1'}", None), ('{"a": "1"}]', None), ('[{"a": "1"}]', None), ('{"a": "1', None), ("ping", None), ("", None), (None, None)])
def test_only_one_json_object_is_read(spark, value, found):
    """Values made up for the test, most of them broken on purpose."""
    row = spark.createDataFrame([(value,)], "v string").select(one_object(F.col("v"), ["a"]).alias("o")).first()
    assert (row.o[0].a if row.o and len(row.o) == 1 and row.o[0] else None) == found


@pytest.mark.parametrize("value,a,b", [
    ('{"a": 1.50, "b": 1e2}', "1.50", "1e2"), ('{"a":123456789012345678901234 ,"b":-0}', "123456789012345678901234", "-0"), ('{"b":\t7.10}', None, "7.10"),
    ('{"a": {"b": [1, 2]}, "b": 7.10}', '{"b":[1,2]}', "7.10"), ('{"a": "[1.50]", "b": 2.50}', "[1.50]", "2.50"), ('{"c": {"a": 1.50}, "b": 3.0}', None, "3.0"),
    (r'{"a": "x \": 5, \"b\": 5, y", "b": 6.0}', 'x ": 5, "b": 5, y', "6.0"), ('{"a": 007, "b": 1}', None, None), ('{"a": true, "b": null}', "true", None)])
def test_numbers_keep_their_text(spark, value, a, b):
    """Values made up for the test."""
    row = spark.createDataFrame([(value,)], "v string").select(one_object(F.col("v"), ["a", "b"]).alias("o")).first()
    found = row.o[0] if row.o and row.o[0] else None
    assert ((found.a, found.b) if found else (None, None)) == (a, b)


def test_a_trailing_line_end_is_no_part_of_an_id_or_a_time(spark):
    row = spark.createDataFrame([("7\n", "2024-01-05T10:00:00Z\n")], "i string, t string").select(clean_id("i").alias("i"), parse_event_time("t").alias("t")).first()
    assert row.i is None and row.t is None
