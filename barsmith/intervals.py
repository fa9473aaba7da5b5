"""Bar intervals and the rules for resampling between them."""

from __future__ import annotations

import enum


class Interval(enum.Enum):
    """A bar interval. The value is its code in requests and saved bars; ``1M`` is a month."""

    min_1 = "1"
    min_3 = "3"
    min_5 = "5"
    min_15 = "15"
    min_30 = "30"
    min_45 = "45"
    hour_1 = "1H"
    hour_2 = "2H"
    hour_3 = "3H"
    hour_4 = "4H"
    daily = "1D"
    weekly = "1W"
    monthly = "1M"

    @classmethod
    def _missing_(cls, value: object) -> None:
        raise ValueError(f"unknown interval {value!r}; use one of {', '.join(CODES)}")

    @property
    def minutes(self) -> int | None:
        """Width in minutes, or None for an interval that follows the trading calendar."""
        if self.value.isdigit():
            return int(self.value)
        if self.value.endswith("H"):
            return 60 * int(self.value[:-1])
        return None

    def nests_in(self, target: Interval) -> bool:
        """Return whether each bar of this interval is fully contained in one ``target`` bar."""
        if self.minutes and target.minutes:
            return target.minutes % self.minutes == 0
        if self.minutes or self is Interval.daily:
            return target.minutes is None
        return self is target


CODES = tuple(interval.value for interval in Interval)
INTRADAY = tuple(interval for interval in Interval if interval.minutes)
CALENDAR = tuple(interval for interval in Interval if not interval.minutes)
