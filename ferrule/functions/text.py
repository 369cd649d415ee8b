"""Text cleaning for raw feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw field: space, tab, CR, LF.
EDGE_WHITESPACE = " \t\r\n"


def strip_edges(col: Column) -> Column:
    """Trim spaces, tabs, CR and LF; null stays null.

    Few texts have such edges, and a look at their first and last character is much
    cheaper than trimming them.
    """
    printable = F.lit("!")  # the first character after the space
    return F.when((col < printable) | (F.substring(col, -1, 1) < printable), F.btrim(col, F.lit(EDGE_WHITESPACE))).otherwise(col)


def blank_to_null(col: Column) -> Column:
    """Trimmed text, with blank mapped to null."""
    t = strip_edges(col)
    return F.when(F.length(t) > 0, t)


def is_blank(col: Column) -> Column:
    """True for null or blank text."""
    return F.coalesce(F.length(strip_edges(col)) == 0, F.lit(True))
