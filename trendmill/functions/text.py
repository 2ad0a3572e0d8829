"""String expressions that follow Python's notion of white space and letters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four information separators, which Python's
# str.strip() also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def unicode_trim(col: Column) -> Column:
    """Trim Unicode white space at both ends (``trim`` removes only spaces)."""
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def collapse_whitespace(col: Column) -> Column:
    """Trim, and make each inner run of Unicode white space one space."""
    return F.regexp_replace(unicode_trim(col), rf"(?U){_WS}+", " ")


def is_blank(col: Column) -> Column:
    """True for NULL, empty or all-white-space strings."""
    return F.coalesce(unicode_trim(col) == F.lit(""), F.lit(True))
