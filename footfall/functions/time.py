"""Event-time arithmetic.

Timestamps are epoch seconds, durations are seconds and window ends are epoch milliseconds. Nothing
here depends on the session time zone.
"""

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MILLIS = 1000

# Larger timestamps are either in milliseconds or come from a faulty clock.
MAX_TS = 9_999_999_999


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def has_usable_ts() -> Column:
    """Return whether ``ts`` is within the valid range, or null if ``ts`` is null."""
    return F.col("ts").between(0, MAX_TS)


def event_time() -> Column:
    """Convert ``ts`` to a timestamp, or to null if it is missing or out of range."""
    return F.when(has_usable_ts(), F.timestamp_seconds("ts")).alias("event_time")


def period_index(size: int, ts: Column | str = "ts") -> Column:
    """Return the index of the ``size``-second period containing ``ts``, counted from the epoch."""
    if size <= 0:
        raise ValueError(f"a period must last at least one second, not {size}")
    return F.floor(_to_column(ts) / size)


def window_end(size: int = HOUR, ts: Column | str = "ts") -> Column:
    """Return the exclusive end of the tumbling window containing ``ts``."""
    return ((period_index(size, ts) + 1) * (size * MILLIS)).alias("window_end")


def epoch_day_to_date(epoch_day: Column | str) -> Column:
    """Convert days since the epoch to a UTC date."""
    return F.date_from_unix_date(_to_column(epoch_day).cast("int"))


@dataclass(frozen=True)
class SlidingWindow:
    """End-exclusive windows of ``size`` seconds that start at every multiple of ``slide``."""

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"need 0 < slide <= size, got slide {self.slide}, size {self.size}"
            )

    @property
    def step(self) -> int:
        """Slide interval in milliseconds."""
        return self.slide * MILLIS

    @property
    def pane(self) -> int:
        """Pane size in seconds: the longest period whose events all belong to the same windows."""
        return gcd(self.size, self.slide)

    def first_end(self, ts: Column | str = "ts") -> Column:
        """Return the end of the earliest window containing ``ts``."""
        return self._end(
            period_index(self.slide, _to_column(ts) - self.size) + 1
        ).alias("first_end")

    def last_end(self, ts: Column | str = "ts") -> Column:
        """Return the end of the latest window containing ``ts``."""
        return self._end(period_index(self.slide, ts)).alias("last_end")

    def _end(self, window_index: Column) -> Column:
        return window_index * self.step + self.size * MILLIS


LAST_HOUR = SlidingWindow(size=HOUR, slide=5 * MINUTE)
