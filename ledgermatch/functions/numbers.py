"""Numbers read from text and numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus, digits, optionally a point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# Java's shortest double text in scientific form, e.g. 1.0E7 or -2.5E-5.
_SCIENTIFIC = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"


def plain_decimal(c: Column) -> Column:
    """The value of a plain decimal text (``'250'``, ``'3.60'``), else null."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def number_text(c: Column) -> Column:
    """Shortest decimal text of a double, with a fractional digit and no exponent.

    ``250.0``, ``3.75``, ``10000000.0`` and ``0.0005`` – Spark's own cast writes
    the last two as ``1.0E7`` and ``5.0E-4``, so such texts are re-spelled by
    moving the decimal point of the (already shortest) mantissa.
    """
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    head = F.regexp_extract(s, _SCIENTIFIC, 2)
    tail = F.regexp_extract(s, _SCIENTIFIC, 3)
    exp = F.regexp_extract(s, _SCIENTIFIC, 4).try_cast("int")
    digits = F.concat(head, F.regexp_replace(tail, "0+$", ""))
    n_digits = F.length(digits)
    # exponent >= 0: the point moves right, padding with zeros when needed
    int_part = F.rpad(digits, F.greatest(exp + 1, n_digits), "0").substr(F.lit(1), exp + 1)
    frac_rest = F.when(n_digits > exp + 1, digits.substr(exp + 2, n_digits))
    positive = F.concat(int_part, F.lit("."), F.coalesce(frac_rest, F.lit("0")))
    # exponent < 0: leading zeros after the point
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    respelled = F.concat(sign, F.when(exp >= 0, positive).otherwise(negative))
    return F.when(s.rlike(_SCIENTIFIC), respelled).otherwise(s)
