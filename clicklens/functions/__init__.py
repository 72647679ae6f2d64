"""Column expressions shared by the operators: channels, calendar, parsing."""

from clicklens.functions.calendar import (
    DAYPARTS, daypart, epoch_day_floor, floor_div, utc_date, utc_hour)
from clicklens.functions.channel import (
    CHANNELS, channel, channel_flags, channel_from_flags, referrer_host)
from clicklens.functions.parsing import (
    is_blank, parse_decimal, parse_int, tokens)

__all__ = [
    "CHANNELS", "DAYPARTS", "channel", "channel_flags", "channel_from_flags", "daypart",
    "epoch_day_floor", "floor_div", "is_blank", "parse_decimal", "parse_int", "referrer_host",
    "tokens", "utc_date", "utc_hour",
]
