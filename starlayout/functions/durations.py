"""ISO-8601 match durations such as ``PT9M32.4560123S``.

A value parses when it is exactly ``PT`` followed by at least one of hours
``nH``, minutes ``nM`` and seconds ``n[.fraction]S`` in that order, with
decimal digits only: no blanks, signs or clock notation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a valid duration; groups 1 to 3 hold hours, minutes and seconds.
DURATION_PATTERN = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?\z"


def duration_is_valid(text: Column) -> Column:
    """True when ``text`` is a well-formed duration, false otherwise (also for NULL)."""
    return F.coalesce(text.rlike(DURATION_PATTERN) & (F.length(text) > F.lit(2)), F.lit(False))


def duration_seconds(text: Column) -> Column:
    """Seconds of a well-formed duration as a double; NULL when malformed."""

    def part(group: int) -> Column:
        value = F.regexp_extract(text, DURATION_PATTERN, group)
        return F.when(value == "", F.lit(0.0)).otherwise(value.cast("double"))

    total = part(1) * F.lit(3600.0) + part(2) * F.lit(60.0) + part(3)
    return F.when(duration_is_valid(text), total)
