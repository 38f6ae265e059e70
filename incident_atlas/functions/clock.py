"""Time-of-day expressions. Times are kept as strings because the encoding depends on the exact text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# H:MM:SS or HH:MM:SS, from 0:00:00 to 23:59:59.
VALID_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def to_24_hour(time_parts: str, hour: str, am_pm: str) -> Column:
    """Build a 24-hour time string from a time's colon-separated parts, numeric hour and AM/PM marker.

    Only an exact ``PM`` is treated as PM. 12 AM becomes an unpadded ``0``, and hours that need no conversion
    keep their original formatting. Values are not range-checked; the addition wraps at 32 bits.
    """
    pm_hour_sql = f"shiftright(shiftleft({hour} + 12L, 32), 32)"
    return F.expr(
        f"""concat(CASE WHEN {am_pm} = 'PM' AND {hour} != 12 THEN string({pm_hour_sql})
                        WHEN {am_pm} != 'PM' AND {hour} = 12 THEN '0'
                        ELSE get({time_parts}, 0) END,
                   ':', get({time_parts}, 1), ':', get({time_parts}, 2))"""
    )


def hour_of_day(time: str) -> Column:
    """Return the hour (0 to 23) of a 24-hour time string, or null if it is invalid."""
    return _if_valid_time(time, _hour_sql(time))


def seconds_of_day(time: str) -> Column:
    """Return the seconds since midnight for a 24-hour time string, or null if it is invalid."""
    return _if_valid_time(
        time,
        f"{_hour_sql(time)} * 3600 + int(substr({time}, -5, 2)) * 60 + int(right({time}, 2))",
    )


def _hour_sql(time: str) -> str:
    return f"int(substring_index({time}, ':', 1))"


def _if_valid_time(time: str, value: str) -> Column:
    return F.expr(f"if({time} RLIKE r'{VALID_TIME_PATTERN}', {value}, NULL)")
