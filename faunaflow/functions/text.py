"""Free-text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tab, line feed, carriage return, NUL and vertical tab each become a space;
# a double quote becomes an apostrophe.
_FROM = "\t\n\r\x00\x0b\""
_TO = "     '"


def sanitize(c: Column) -> Column:
    """Replace control characters by spaces and double quotes by apostrophes.

    One character in, one character out: no trimming and no collapsing.
    """
    return F.translate(c, _FROM, _TO)
