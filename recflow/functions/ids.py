"""Clean integer ids from raw id text.

Raw ids arrive as text from files and JSON messages, with padding, leading
zeros and junk. A clean id is text that, trimmed of spaces, is 1 to 10 ASCII
digits whose value fits a signed 32-bit integer. Its value is that number, so
'007' and ' 7 ' are both 7. Anything else ('7.9', '1e2', 'abc', '', null) is
no id and maps to null. Ids are cleaned before grouping, so '7' and '007'
fall together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
_DIGITS = r"\A[0-9]{1,10}\z"


def clean_id(c: Column | str) -> Column:
    """Integer value of an id text, or null when it is no clean id."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    as_long = trimmed.try_cast("long")
    return F.when(trimmed.rlike(_DIGITS) & (as_long <= F.lit(INT_MAX)), as_long.cast("int"))


def is_clean_id(c: Column | str) -> Column:
    """True when the text is a clean id; false for junk and null."""
    return F.coalesce(clean_id(c).isNotNull(), F.lit(False))
