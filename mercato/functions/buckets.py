"""Score and grade buckets from ordered cuts."""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def validate_cuts(cuts: Sequence, name: str) -> tuple:
    """Cuts must be strictly increasing."""
    cuts = tuple(cuts)
    if not cuts or any(a >= b for a, b in zip(cuts, cuts[1:])):
        raise ValueError(f"{name} must be a non-empty, strictly increasing sequence: {cuts!r}")
    return cuts


def cuts_at_most(c: str | Column, cuts: Sequence) -> Column:
    """How many of ``cuts`` are less than or equal to the value; NULL for NULL."""
    value = _col(c)
    total = None
    for cut in cuts:
        hit = (value >= F.lit(cut)).cast("int")
        total = hit if total is None else total + hit
    return total


def rising_score(c: str | Column, cuts: Sequence) -> Column:
    """1 + the number of cuts at or below the value: larger values score higher."""
    return (F.lit(1) + cuts_at_most(c, cuts)).cast("int")


def falling_score(c: str | Column, cuts: Sequence) -> Column:
    """(cuts + 1) - the number of cuts at or below the value: smaller values score higher."""
    return (F.lit(len(cuts) + 1) - cuts_at_most(c, cuts)).cast("int")


# Customer grades, lowest first; each grade holds scores up to and including its cut,
# and the last grade holds everything above the last cut.
GRADE_LABELS = ("WHITE", "BLUE", "RED", "BLACK")


def grade_of(score: str | Column, cuts: Sequence, labels: Sequence[str] = GRADE_LABELS) -> Column:
    """The label of the first cut the score does not exceed; the last label otherwise.

    Cuts are compared exactly as decimals, so a score equal to a cut takes the
    lower grade.
    """
    cuts = validate_cuts([Decimal(str(c)) for c in cuts], "grade cuts")
    if len(labels) != len(cuts) + 1:
        raise ValueError("need exactly one more label than cuts")
    value = _col(score)
    expr = F.when(value <= F.lit(cuts[0]), F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:]):
        expr = expr.when(value <= F.lit(cut), F.lit(label))
    return expr.when(value.isNotNull(), F.lit(labels[-1]))
