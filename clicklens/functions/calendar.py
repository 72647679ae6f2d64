"""UTC calendar fields and parts of day from epoch seconds.

All arithmetic is on integers, so no result depends on the session time zone:
``hour(timestamp_seconds(x))`` would follow ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Days since 1970-01-01 of 0001-01-01 and 9999-12-31.
FIRST_DAY, LAST_DAY = -719162, 2932896

# Parts of the day, in the order reports list them.
DAYPARTS = ("Morning", "AfterNoon", "Evening", "Night")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value: Column | str, divisor: int) -> Column:
    """Integer division rounding toward minus infinity (-1 div 3600 is -1).

    Integer arithmetic only, so no value overflows or loses digits.
    """
    v = _col(value).cast("long")
    d = F.lit(divisor).cast("long")
    return F.call_function("div", v, d) - F.when(v % d < 0, 1).otherwise(0)


def epoch_day_floor(ts: Column | str) -> Column:
    """Days since 1970-01-01 of an epoch-seconds value, rounded down."""
    return floor_div(ts, SECONDS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of epoch seconds; NULL outside the years 1 to 9999."""
    day = epoch_day_floor(ts)
    return F.date_from_unix_date(F.when(day.between(FIRST_DAY, LAST_DAY), day).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23, of epoch seconds."""
    return (F.pmod(_col(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def daypart(hour: Column | str, midnight: str = "Night") -> Column:
    """Part of day of an hour: 1-11 Morning, 12-15 AfterNoon, 16-19 Evening,
    20-23 Night.  Hour 0 goes to ``midnight``: ``Night`` in the batch
    application, ``Morning`` in the notebook reports.  NULL stays NULL."""
    if midnight not in DAYPARTS:
        raise ValueError(f"midnight must be one of {DAYPARTS}")
    h = _col(hour)
    return (F.when(h.isNull(), F.lit(None).cast("string"))
            .when(h == 0, F.lit(midnight))
            .when(h < 12, F.lit("Morning"))
            .when(h < 16, F.lit("AfterNoon"))
            .when(h < 20, F.lit("Evening"))
            .otherwise(F.lit("Night")))
