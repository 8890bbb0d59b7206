"""Normalising free-text codes and comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: str | Column) -> Column:
    """A status or type code trimmed of surrounding white space and lower-cased.

    NULL stays NULL.  Only spaces, tabs and line breaks count as white space.
    """
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def clean_state(c: str | Column) -> Column:
    """A two-letter state trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def collapse_whitespace(c: str | Column) -> Column:
    """Every run of white space (line breaks included) becomes one space, the
    ends are trimmed, and an empty result becomes NULL.  Letters, accents and
    emoji are kept as they are."""
    collapsed = F.regexp_replace(F.regexp_replace(_col(c), r"\s+", " "), r"^ | $", "")
    return F.when(collapsed != "", collapsed)
