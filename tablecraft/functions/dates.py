"""Text-to-DATE parsing that never raises: anything malformed becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.util import as_column

# Full month name, one space, one- or two-digit day, comma, space, four-digit year.
LONG_DATE_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
# Day and month of one or two digits, then a two-digit year.
SHORT_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"


def parse_long_date(col: Column | str) -> Column:
    """Parse 'April 9, 2013' (any letter case, day with one or two digits) to a DATE.

    Abbreviated months, ISO dates, impossible days and any other text give NULL.
    """
    c = as_column(col)
    return F.when(c.rlike(LONG_DATE_SHAPE), F.try_to_date(c, "MMMM d, yyyy"))


def parse_short_date(col: Column | str, pivot: int = 70) -> Column:
    """Parse day/month/two-digit-year text such as '13/02/21' or '1/3/20' to a DATE.

    Two-digit years below ``pivot`` are 20xx, the others 19xx (the usual ``%y`` rule,
    where 69 is 2069 and 70 is 1970). ISO dates, four-digit years and impossible days
    give NULL. The century is prefixed as text, so the text is parsed only once.
    """
    c = as_column(col)
    yy = F.substring_index(c, "/", -1)
    century = F.when(yy >= F.lit(f"{pivot:02d}"), F.lit("19")).otherwise(F.lit("20"))
    full = F.concat(F.substring_index(c, "/", 2), F.lit("/"), century, yy)
    return F.when(c.rlike(SHORT_DATE_SHAPE), F.try_to_date(full, "d/M/yyyy"))
