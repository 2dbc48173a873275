"""Evaluate expensive per-row columns once, before any later filter.

Catalyst pushes a filter below the projections it depends on and substitutes
the projected expressions into the condition.  For a column derived from a
JSON parse, that repeats the parse in the filter and again in the projection.
Passing the row through a one-element ``inline`` (a Generate node) stops the
substitution: the columns are computed once and the filter reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, with filters above unable to re-evaluate them."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
