"""Parsing of delivered sample times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: date and time separated by a space or by 'T', whole seconds, no zone.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_time_column(name: str) -> Column:
    """TIMESTAMP_NTZ of the text column ``name`` after trimming white space.

    NULL when the text is not in one of the accepted layouts or names an impossible date or
    time (``2023-02-30``, hour 25); ``try_cast`` keeps this NULL instead of failing under ANSI.
    """
    trimmed = F.btrim(F.col(name), F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed.rlike(TIME_PATTERN), F.replace(trimmed, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz"))


def weekday_monday0(ts: Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(ts)
