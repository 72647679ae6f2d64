"""Date bounds given as UTC dates, date-times or epoch seconds."""

import datetime as dt

import pytest

from clicklens.operators.bounds import to_epoch_seconds


@pytest.mark.parametrize("bound,expected", [
    (1705276800, 1705276800),
    ("2024-01-15", 1705276800),
    ("2024-01-15 00:00:01", 1705276801),
    ("2024-01-15T12:00:00", 1705320000),
    (dt.date(2024, 1, 15), 1705276800),
    (dt.datetime(2024, 1, 15, 1, 0, 0), 1705280400),
    (dt.datetime(2024, 1, 15, 1, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=1))), 1705276800),
    ("1969-12-31", -86400),
])
def test_bounds(bound, expected):
    assert to_epoch_seconds(bound) == expected


@pytest.mark.parametrize("bound", [True, 1.5, "15.01.2024"])
def test_rejected_bounds(bound):
    with pytest.raises((TypeError, ValueError)):
        to_epoch_seconds(bound)
