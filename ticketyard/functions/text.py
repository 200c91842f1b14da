"""Text tests and normal forms used by the reports. Stored text is never changed by these."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the feed produces it: spaces, tabs, line breaks and the no-break space.
_WS = "[ \\t\\n\\r\\f\\u000B\\u00A0]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: str | Column) -> Column:
    """True for non-NULL text that is empty or white space only; NULL for NULL."""
    return _col(text).rlike(f"^{_WS}*$")


def street_key(street: str | Column) -> Column:
    """Street text with outer white space removed, inner runs made one space, upper-cased; NULL if blank."""
    s = F.upper(F.regexp_replace(F.regexp_replace(_col(street), f"^{_WS}+|{_WS}+$", ""), f"{_WS}+", " "))
    return F.when(s != "", s)


def plate_key(plate: str | Column) -> Column:
    """Plate text without surrounding white space, upper-cased; NULL if nothing is left."""
    s = F.upper(F.regexp_replace(_col(plate), f"^{_WS}+|{_WS}+$", ""))
    return F.when(s != "", s)
