"""Text clean-up shared by the layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-width comma used by some carriers between shipment numbers.
FULL_WIDTH_COMMA = "，"


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 at both ends; tabs and ideographic spaces stay."""
    return F.trim(c)


def normalise_shipment_list(c: Column) -> Column:
    """Trim, then turn every space and full-width comma into ','.

    ``' A，B C '`` becomes ``'A,B,C'``; ``'A, B'`` becomes ``'A,,B'`` (the
    empty element is kept, as splitting later keeps it too).
    """
    trimmed = trim_spaces(c)
    return F.replace(F.replace(trimmed, F.lit(" "), F.lit(",")), F.lit(FULL_WIDTH_COMMA), F.lit(","))


def split_first(c: Column, sep: str) -> tuple[Column, Column]:
    """Split at the first ``sep``: (part before, part after or null when absent)."""
    parts = F.split(c, F.lit(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)
