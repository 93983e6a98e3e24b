"""Strict reading of JSON objects from message values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

#: Stands before a number while it is read as a string; two of the characters are for private use only.
_MARK = "\ue000#\ue000"


def one_object(text: Column, fields) -> Column:
    """An array with the named fields of ``text`` as strings, if it is exactly one JSON object.

    The text is read as the content of an array, so trailing text and a second
    object show; single quotes are no JSON. Otherwise the array is null or does not
    have one element. A number keeps its text: 1.50 stays 1.50.
    """
    schema = "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"
    is_object = text.rlike(r"\A\s*\{[\s\S]*\}\s*\z")
    parse = lambda t: F.when(is_object, F.from_json(F.concat(F.lit("["), t, F.lit("]")), schema, {"allowSingleQuotes": "false"}))
    # Spark writes numbers anew (1.50 as 1.5), so they are read as marked strings and the marks removed. Quotes
    # within a JSON string are escaped, so a field's name with plain quotes and a colon is never part of one.
    number = rf'("(?:{"|".join(fields)})"\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])'
    found = parse(F.when(text.rlike(number), F.regexp_replace(text, number, f'$1"{_MARK}$2"')).otherwise(text))
    plain = lambda value: F.when(value.contains(_MARK), F.regexp_replace(value, f'"?{_MARK}({_NUMBER})"?', "$1")).otherwise(value)
    return F.transform(found, lambda x: F.struct(*(plain(x[f]).alias(f) for f in fields)))
