"""Aggregates with the reconciliation's null and order rules.

* ``first_non_null`` – the first non-null value in an explicit row order. Spark's
  ``first(ignorenulls=True)`` depends on the order rows reach a task after a
  shuffle, so the order is carried as a struct and the smallest one counts. The
  value itself ends the struct, so rows tied on the order give the smallest
  value and the result does not depend on partitioning.
* ``sum_or_zero`` – a sum of non-null values that is 0.0 for an all-null group.
* ``distinct_in_order`` – distinct values of a group in order of first
  appearance, joined to one text, computed in two aggregation steps so that a
  hot group is reduced to its distinct values before it reaches one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_non_null(c: Column | str, order: Sequence[Column | str]) -> Column:
    """First non-null value of ``c`` in ascending ``order`` (nulls ignored).

    The value stands once in what is sorted and shuffled, as the last part of its place.
    """
    c = F.col(c) if isinstance(c, str) else c
    key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order], c.alias("_value"))
    return F.min(F.when(c.isNotNull(), key))["_value"]


def sum_or_zero(c: Column | str) -> Column:
    """Sum of the non-null values, 0.0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def distinct_in_order(df: DataFrame, group: Sequence[str], value: str, order: Sequence[str],
                      out: str, sep: str = ",", null_if_any_null: bool = False) -> DataFrame:
    """Per group, the distinct ``value`` texts in order of first appearance.

    Step one keeps one row per (group, value) with its first position; step two
    sorts those few rows per group and joins them. With ``null_if_any_null`` a
    group holding a null value gives null, otherwise nulls are skipped.
    Returns the group columns and ``out``.
    """
    order_key = F.struct(*[F.col(o) for o in order])
    firsts = (df.groupBy(*group, value)
                .agg(F.min(order_key).alias("_first")))
    joined = (firsts.groupBy(*group)
                    .agg(F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(),
                                                            F.struct(F.col("_first"), F.col(value))))).alias("_items"),
                         F.max(F.col(value).isNull()).alias("_has_null")))
    text = F.when(F.size("_items") > 0, F.array_join(F.transform("_items", lambda x: x[value]), sep))
    if null_if_any_null:
        text = F.when(~F.col("_has_null"), text)
    return joined.select(*group, text.alias(out))


def rollup_with_list(df: DataFrame, group: Sequence[str], item: str, order: Sequence[str],
                     firsts: Sequence[str], sums: Sequence[str], list_out: str, sep: str = ",",
                     null_if_any_null: bool = False) -> DataFrame:
    """Per group: first non-null values, sums, and the distinct ``item`` texts in order.

    Two aggregations: per (group, item) the first position, each field's first
    non-null value with its position, and partial sums; then per group the
    smallest of those, the totals and the sorted list. Every step combines
    map-side, and a hot group reaches one task only as its distinct items.
    """
    order_key = F.struct(*[F.col(o) for o in order])
    step1 = [F.min(order_key).alias("_first")]
    step1 += [F.min(F.when(F.col(f).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(f).alias("v"))))
               .alias(f"_f_{f}") for f in firsts]
    step1 += [F.sum(s).alias(f"_s_{s}") for s in sums]
    per_item = df.groupBy(*group, item).agg(*step1)
    step2 = [F.min(f"_f_{f}")["v"].alias(f) for f in firsts]
    step2 += [F.coalesce(F.sum(f"_s_{s}"), F.lit(0.0)).alias(s) for s in sums]
    step2 += [F.array_sort(F.collect_list(F.when(F.col(item).isNotNull(),
                                                 F.struct(F.col("_first"), F.col(item))))).alias("_items"),
              F.max(F.col(item).isNull()).alias("_has_null")]
    rolled = per_item.groupBy(*group).agg(*step2)
    text = F.when(F.size("_items") > 0, F.array_join(F.transform("_items", lambda x: x[item]), sep))
    if null_if_any_null:
        text = F.when(~F.col("_has_null"), text)
    return rolled.withColumn(list_out, text).drop("_items", "_has_null")
