"""Event-time text to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, a blank or T, time, an optional fraction of
# 1 to 9 digits and an optional zone (Z or +HH:MM / -HH:MM).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"


def parse_event_time(text: Column) -> Column:
    """Timestamp of an event-time text, or null when the text is not a valid time.

    Text without a zone is UTC, whatever the session time zone.  Digits below a
    microsecond are cut.  Impossible dates and hours give null.
    """
    shaped = text.rlike(EVENT_TIME_PATTERN)
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(shaped, F.try_to_timestamp(zoned))


def window_text(ts: Column) -> Column:
    """Second-precision text of a window bound, in the session time zone.

    Jobs run with the session in UTC (see :func:`declinewatch.session.configure`).
    """
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
