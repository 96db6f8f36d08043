"""Service flags: supplied ones, three-valued derivations and text spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from otifkit.functions.text import col_

# Accepted flag spellings in CSV files, compared case-insensitively.
TRUE_SPELLINGS = ["true", "t", "yes", "y", "1", "on"]
FALSE_SPELLINGS = ["false", "f", "no", "n", "0", "off"]


def is_true(c: Column | str) -> Column:
    """A flag that is true; null counts as not true."""
    return col_(c).eqNullSafe(F.lit(True))


def derived_on_time(actual: Column | str, agreed: Column | str) -> Column:
    """Delivered on or before the agreed date; null when either date is null."""
    return col_(actual) <= col_(agreed)


def derived_in_full(delivered: Column | str, ordered: Column | str) -> Column:
    """Delivered quantity covers the order; null when either is null."""
    return col_(delivered) >= col_(ordered)


def derived_otif(on_time: Column, in_full: Column) -> Column:
    """SQL AND: false if either is false, null if neither is false and one is null."""
    return on_time & in_full


def parse_flag(text: Column | str) -> Column:
    """Flag text to boolean, case ignored; null for an empty field or an unknown spelling."""
    t = F.lower(col_(text))
    return F.when(t.isin(TRUE_SPELLINGS), F.lit(True)).when(t.isin(FALSE_SPELLINGS), F.lit(False))


def is_flag_text(text: Column | str) -> Column:
    """True when the text is one of the accepted spellings, case ignored."""
    t = F.lower(col_(text))
    return t.isin(TRUE_SPELLINGS + FALSE_SPELLINGS)
