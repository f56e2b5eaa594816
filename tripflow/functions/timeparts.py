"""Calendar parts and boundary-counting differences of zone-less timestamps.

Trip times are wall-clock values without a zone, so every expression here reads
calendar fields directly and never converts through a session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(ts) -> Column:
    """Three-letter English weekday name, such as 'Mon'."""
    return F.dayname(_col(ts))


def month_name(ts) -> Column:
    """Three-letter English month name, such as 'Jan'."""
    return F.monthname(_col(ts))


def hour_of_day(ts) -> Column:
    """Hour 0 to 23 as a long."""
    return F.hour(_col(ts)).cast("long")


def day_diff(start, end) -> Column:
    """Signed number of midnights crossed from ``start`` to ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def minute_diff(start, end) -> Column:
    """Signed number of minute boundaries crossed from ``start`` to ``end``.

    Equal to the difference of both times truncated to the minute: 10:00:59
    to 10:01:00 is 1, 10:00:00 to 10:00:59 is 0.
    """
    start, end = _col(start), _col(end)
    return (
        day_diff(start, end).cast("long") * 1440
        + (F.hour(end) - F.hour(start)).cast("long") * 60
        + (F.minute(end) - F.minute(start)).cast("long")
    )


def seconds_between(start, end) -> Column:
    """Signed elapsed seconds (with fractions) from ``start`` to ``end``."""
    start, end = _col(start), _col(end)
    return (
        day_diff(start, end).cast("double") * 86400.0
        + (F.hour(end) - F.hour(start)).cast("double") * 3600.0
        + (F.minute(end) - F.minute(start)).cast("double") * 60.0
        + (F.second(end) - F.second(start)).cast("double")
        + (_micros_of_second(end) - _micros_of_second(start)) / 1e6
    )


def _micros_of_second(ts: Column) -> Column:
    # Fraction of the current second in microseconds, read from the wall clock.
    return (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long") % 1_000_000


def month_start(ts) -> Column:
    """First day of the timestamp's month as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def year_month(ts) -> Column:
    """'YYYY-MM' of the timestamp."""
    return F.date_format(_col(ts), "yyyy-MM")


def hour_start(ts) -> Column:
    """The timestamp truncated to its hour, still zone-less."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 on the same wall clock, as a long."""
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 on the same wall clock, as a long."""
    return epoch_seconds(ts) * 1_000_000 + _micros_of_second(_col(ts)).cast("long")
