"""Timezone-naive date and timestamp helpers. Results are independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from weftworks.functions.text import anchor_pattern

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()

# The calendar months of each selling season.
SEASONS = {"low": (1, 2, 3, 4), "mid": (5, 6, 7, 12), "high": (8, 9, 10, 11)}

_YEAR = r"(?!0000)\d{4}"
_ISO_TIME = anchor_pattern(rf"({_YEAR}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?)")
_ISO_DATE = anchor_pattern(
    rf"({_YEAR}-\d\d-\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?+"
)
_DAY_FIRST_TIME = anchor_pattern(
    rf"(\d\d?)([./])(\d\d?)\2({_YEAR})( \d\d?:\d\d(?::\d\d)?)?"
)

# Excel serial dates count days from this epoch; the range covers years 1 to 9999.
_SERIAL_EPOCH = "1899-12-30"
_SERIAL_DAYS = (-693_593, 2_958_466)


def iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss``; null if malformed or invalid."""
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def iso_date(text: Column) -> Column:
    """Parse only the date part of :func:`iso_time` input, which is cheaper than a full parse."""
    return F.regexp_extract(text, _ISO_DATE, 1).try_cast("date")


def day_first_time(text: Column) -> Column:
    """Parse ``d/M/yyyy`` or ``d.M.yyyy`` with an optional ``H:mm[:ss]``; null if invalid."""
    # The second alternative matches any other input and produces "--", which casts to null.
    year_first = F.regexp_replace(text, rf"(?s){_DAY_FIRST_TIME}|\A.*", "$4-$3-$1$5")
    return year_first.try_cast("timestamp_ntz")


def serial_time(days: Column) -> Column:
    """Convert an Excel serial date to a timestamp (nearest second); null outside years 1-9999."""
    seconds = F.round(days * SECONDS_PER_DAY)
    lower_bound, upper_bound = (day * SECONDS_PER_DAY for day in _SERIAL_DAYS)
    elapsed = seconds.cast("bigint").cast("interval second")
    timestamp = F.lit(_SERIAL_EPOCH).cast("timestamp_ntz") + elapsed
    return F.when((seconds >= lower_bound) & (seconds < upper_bound), timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in whole seconds."""
    return (end - start).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in fractional hours."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def days_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in days, rounded down."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY)


def month_start(timestamp: Column) -> Column:
    """Truncate to the first day of the month, which is how the library represents months."""
    return F.trunc(timestamp.cast("date"), "month")


def month_index(timestamp: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_from_index(index: Column) -> Column:
    """Convert a :func:`month_index` back to the first day of that month."""
    return F.make_date((index / 12).cast("int"), index % 12 + 1, F.lit(1))


def month_range(start: Column, end: Column) -> Column:
    """Return an array of all months from ``start`` to ``end``, inclusive."""
    bounds = [month.cast("timestamp_ntz") for month in (start, end)]
    return F.sequence(*bounds, F.expr("INTERVAL 1 MONTH")).cast("array<date>")


def month_name(month_number: Column) -> Column:
    """Return the full English name for a 1-based month number."""
    return _name_at_index(MONTH_NAMES, month_number - 1)


def weekday_name(timestamp: Column) -> Column:
    """Return the full English name of the day of the week."""
    return _name_at_index(WEEKDAY_NAMES, F.weekday(timestamp))


def season_of(timestamp: Column) -> Column:
    """Return the selling season: ``low``, ``mid`` or ``high``."""
    season_by_month = {
        month: season for season, months in SEASONS.items() for month in months
    }
    return _name_at_index(
        [season_by_month[month] for month in range(1, 13)], F.month(timestamp) - 1
    )


def _name_at_index(names: Sequence[str], index: Column) -> Column:
    return F.get(F.lit(list(names)), index.cast("int"))
