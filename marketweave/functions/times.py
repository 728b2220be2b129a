"""Time arithmetic on epoch microseconds, independent of time zones and daylight saving time."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
)

from marketweave.model import WINDOW_SIZE, WINDOW_SLIDE

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal, or a null timestamp for ``None``."""
    return timestamp_micros(lit(epoch_micros).cast("long"))


def shift_time(time: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to a timestamp."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return call_function("div", number - pmod(number, lit(divisor)), lit(divisor))


def time_bucket_index(time: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing ``time``."""
    return floor_div(unix_micros(time), to_micros(bucket_size))


def time_bucket_start(number: Column, bucket_size: timedelta) -> Column:
    """Return the start timestamp of the bucket with index ``number``."""
    return timestamp_micros(number * to_micros(bucket_size))


def floor_time(time: Column | str, bucket_size: timedelta) -> Column:
    """Round ``time`` down to the start of its epoch-aligned bucket."""
    return time_bucket_start(time_bucket_index(time, bucket_size), bucket_size)


def utc_date(time: Column | str) -> Column:
    """Return the calendar date of ``time`` in UTC."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def get_overlapping_days(
    time_ranges: Iterable[tuple[int, int]],
    before: timedelta,
    after: timedelta = timedelta(0),
) -> set[int]:
    """Return the epoch days overlapping epoch-microsecond ranges padded by ``before``/``after``."""
    day_micros = to_micros(DAY)
    before_micros = to_micros(before)
    after_micros = to_micros(after)
    day_ranges = (
        range(
            (start - before_micros) // day_micros,
            (end + after_micros) // day_micros + 1,
        )
        for start, end in time_ranges
    )
    return set().union(*day_ranges)


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned sliding windows with an inclusive start and exclusive end.

    Time is divided into *panes*, each one slide long. Window ``n`` spans ``panes`` consecutive
    panes starting at pane ``n``, so events can be pre-aggregated per pane before being exploded
    into their windows.
    """

    size: timedelta = WINDOW_SIZE
    slide: timedelta = WINDOW_SLIDE

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                "the window size must be a positive whole number of slides"
            )

    @property
    def panes(self) -> int:
        """Number of panes per window, which is also the number of windows containing each event."""
        return self.size // self.slide

    def pane(self, time: Column | str) -> Column:
        """Return the index of the pane containing ``time``."""
        return time_bucket_index(time, self.slide)

    def covering(self, pane: Column) -> Column:
        """Explode ``pane`` into the indices of the windows that contain it."""
        return explode(sequence(pane - (self.panes - 1), pane))

    def start(self, number: Column) -> Column:
        """Return ``window_start`` for the window with index ``number``."""
        return time_bucket_start(number, self.slide).alias("window_start")

    def end(self, number: Column) -> Column:
        """Return ``window_end`` for the window with index ``number``."""
        return time_bucket_start(number + self.panes, self.slide).alias("window_end")


DEFAULT_WINDOWS = SlidingWindows()
