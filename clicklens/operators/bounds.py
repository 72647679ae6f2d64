"""Time bounds given as UTC dates, date-times or epoch seconds."""

from __future__ import annotations

import datetime as dt

Bound = int | str | dt.date | dt.datetime


def to_epoch_seconds(bound: Bound) -> int:
    """Epoch seconds of a bound; strings and naive values are read as UTC.

    Accepts an int (epoch seconds), ``YYYY-MM-DD``, ``YYYY-MM-DD HH:MM:SS``,
    ``date`` or ``datetime``.
    """
    if isinstance(bound, bool):
        raise TypeError("a bound cannot be a bool")
    if isinstance(bound, int):
        return bound
    if isinstance(bound, str):
        text = bound.strip().replace("T", " ")
        fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
        bound = dt.datetime.strptime(text, fmt)
    if isinstance(bound, dt.datetime):
        if bound.tzinfo is None:
            bound = bound.replace(tzinfo=dt.timezone.utc)
        return int(bound.timestamp())
    if isinstance(bound, dt.date):
        return int(dt.datetime(bound.year, bound.month, bound.day,
                               tzinfo=dt.timezone.utc).timestamp())
    raise TypeError(f"unsupported bound {bound!r}")
