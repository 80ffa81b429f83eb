"""Time-zone independent date and epoch helpers.

Spark renders TIMESTAMP values in the session time zone; these helpers work
from epoch microseconds instead, so results do not change with the session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP (instant) column."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def ntz_as_utc_micros(ts: Column) -> Column:
    """Epoch microseconds of a TIMESTAMP_NTZ wall-clock value read as UTC."""
    day = F.unix_date(F.to_date(ts)).cast("long")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60
    frac = F.date_part(F.lit("SECOND"), ts)  # seconds with microseconds, as a decimal
    return (
        day * F.lit(MICROS_PER_DAY)
        + secs.cast("long") * F.lit(1_000_000)
        + (frac * F.lit(1_000_000)).cast("long")
    )
