"""The day-month-year date rule of order-line files.

A date text that is null, empty or only white space is blank (null).  Any other
text, trimmed, must read ``d-m-yyyy``: one or two digits of day and of month,
four digits of year, ``-`` between them, naming a real calendar day.  Anything
else is a bad date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from otifkit.functions.text import col_, is_blank, trim_ws

DMY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"


def _named_day(t: Column) -> Column:
    """The day that text of the right shape names; null when it does not exist.

    Spark casts year-month-day text several times faster than it parses by a pattern.
    """
    month = F.substring_index(F.substring_index(t, "-", 2), "-", -1)
    return F.concat(F.substring_index(t, "-", -1), F.lit("-"), month, F.lit("-"), F.substring_index(t, "-", 1)).try_cast("date")


def parse_dmy(c: Column | str) -> Column:
    """Parsed date, or null when the text is blank or does not follow the rule.

    Most texts have no white space around them, so only those without the right shape are trimmed.
    """
    c = col_(c)
    trimmed = trim_ws(c)
    return F.when(c.rlike(DMY_SHAPE), _named_day(c)).when(trimmed.rlike(DMY_SHAPE), _named_day(trimmed))


def is_unread(c: Column | str, date: Column | str) -> Column:
    """True where the text ``c`` is not blank and gave no ``date``; never null."""
    return col_(date).isNull() & F.coalesce(trim_ws(c) != F.lit(""), F.lit(False))


def is_bad_date(c: Column | str) -> Column:
    """True for non-blank text that the rule rejects; never null."""
    return is_unread(c, parse_dmy(c))


def date_class(c: Column | str) -> Column:
    """'blank', 'valid' or 'invalid'."""
    c = col_(c)
    return (
        F.when(is_blank(c), F.lit("blank"))
        .when(parse_dmy(c).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``; null when either is null."""
    return F.datediff(col_(later), col_(earlier))


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col_(c)).cast("date")


def utc_date(moment: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
