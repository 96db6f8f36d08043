"""Text predicates and normal forms.

White space here is Unicode white space (the ``White_Space`` property).
Trimming uses ``btrim`` with that character set, which is a plain scan of the
string ends rather than a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULLIF(c, ''): an empty string becomes null; nothing is trimmed."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col_(c), F.lit(WHITE_SPACE))


def is_space_only(c: Column | str) -> Column:
    """Non-empty and made only of white space."""
    c = col_(c)
    return (c != F.lit("")) & (trim_ws(c) == F.lit(""))


def has_edge_space(c: Column | str) -> Column:
    """Starts or ends with white space."""
    c = col_(c)
    return trim_ws(c) != c


def is_blank(c: Column | str) -> Column:
    """Null, empty, or only white space; never null itself."""
    c = col_(c)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def normal_id(c: Column | str) -> Column:
    """An id with surrounding white space removed and letters upper-cased."""
    return F.upper(trim_ws(c))


def normal_text(c: Column | str) -> Column:
    """Trimmed and case-folded text, for matching names and states."""
    return F.lower(trim_ws(c))
