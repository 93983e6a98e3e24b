"""Event-time parsing and formatting.

Event times come as text inside JSON messages. Accepted: ``YYYY-MM-DD``,
then ``T`` or a space, ``HH:MM:SS``, an optional fraction, and an optional
``Z`` or ``+HH:MM``/``-HH:MM`` offset. Text without an offset is UTC. The
result is that instant; any other text, an impossible date or null gives
null. Parsing never raises, whatever the session's ANSI setting or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or space, time, optional fraction, optional zone.
EVENT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

# Output format of event times in published messages: UTC to whole seconds.
ISO_SECONDS_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def is_event_time(c: Column | str) -> Column:
    """True when the text has the accepted event-time form (null is false)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(EVENT_TIME_PATTERN), F.lit(False))


def parse_event_time(c: Column | str) -> Column:
    """Timestamp of an event-time text, null when it does not parse.

    A zone-less text gets an explicit 'Z' so the session time zone never
    changes the instant.
    """
    c = F.col(c) if isinstance(c, str) else c
    zoned = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(is_event_time(c), zoned.try_cast("timestamp"))


def format_utc_seconds(c: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DDTHH:MM:SSZ' in UTC, whatever the session zone."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), ISO_SECONDS_UTC)
