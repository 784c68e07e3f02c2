"""Canonical identifiers.

Customer numbers arrive as text ('200123', ' 200123 ', '200123.0') or as binary
floats (200123.0, NaN). Every join and lookup uses one canonical text form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_text_id(col: Column | str) -> Column:
    """Text id: surrounding blanks removed, text before the first '.', empty → null."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.trim(F.substring_index(F.trim(c), ".", 1))
    return F.when(head == "", F.lit(None).cast("string")).otherwise(head)


def canonical_float_id(col: Column | str) -> Column:
    """Float id: truncated toward zero and written as integer digits; NaN and null → null."""
    c = F.col(col) if isinstance(col, str) else col
    as_long = c.try_cast("long")
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string")).otherwise(as_long.cast("string"))
