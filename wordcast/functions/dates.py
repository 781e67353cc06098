"""Date and time parsing with validation; invalid text gives NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted post times: 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ' (the Z is ignored, no zone shift).
# Hours run 00-23 and minutes and seconds 00-59; the calendar date itself is checked by the cast.
POST_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]|T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z)\z"
)

# A calendar day written as the leading 'yyyy-MM-dd' of a longer text.
DAY_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A day as the eight digits yyyyMMdd.
YYYYMMDD_PATTERN = r"^[0-9]{8}\z"


def parse_post_time(text: Column) -> Column:
    """The local date-time named by a post's date text, as TIMESTAMP_NTZ, or NULL if it is not a real one."""
    wall = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(text.rlike(POST_TIME_PATTERN), wall.try_cast("timestamp_ntz"))


def parse_term_day(text: Column) -> Column:
    """The day named by the first ten characters of a file date ('yyyy-MM-dd...'), or NULL."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DAY_PREFIX_PATTERN), head.try_cast("date"))


def day_from_yyyymmdd(value: Column) -> Column:
    """The day named by an integer yyyyMMdd, or NULL when it is not a real calendar date."""
    digits = value.cast("string")
    iso = F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    return F.when(digits.rlike(YYYYMMDD_PATTERN), iso.try_cast("date"))
