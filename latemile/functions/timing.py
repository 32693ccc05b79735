"""Wall-clock arithmetic on timestamps without a time zone.

`datediff` counts date boundaries, and `timestampdiff` truncates toward zero and depends on the session time
zone. Subtracting the timestamps directly avoids these problems.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, trunc

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` is before `start`."""
    return (end - start).cast("decimal(18,6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_HOUR


def days_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY


def whole_days_between(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, rounded down: minus one hour gives -1 and nine hours gives 0."""
    return floor(days_between(start, end)).cast("int")


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")
