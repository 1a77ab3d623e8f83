"""Column expressions used by the layouts and the comparison.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from ledgermatch.functions.aggregates import (
    distinct_in_order,
    first_non_null,
    sum_or_zero,
)
from ledgermatch.functions.dates import (
    month_day_date,
    serial_day_date,
    strict_date,
)
from ledgermatch.functions.numbers import number_text, plain_decimal
from ledgermatch.functions.text import (
    normalise_shipment_list,
    split_first,
    trim_spaces,
)

__all__ = [
    "distinct_in_order",
    "first_non_null",
    "month_day_date",
    "normalise_shipment_list",
    "number_text",
    "plain_decimal",
    "serial_day_date",
    "split_first",
    "strict_date",
    "sum_or_zero",
    "trim_spaces",
]
