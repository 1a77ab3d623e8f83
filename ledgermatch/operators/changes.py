"""What changed between two states of the bills: after a month-end close, or against superseded files."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOLERANCE = 0.001
BILLED_VALUES = ("unit_price", "chargeable_weight", "n_pieces")


def comparison_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Waybills whose side or summary differs between two wide freight comparisons.

    Null counts as a value; a waybill that only one of the two has is a change.
    """
    def shaped(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("waybill_no").isNotNull()).select(
            "waybill_no", F.col("side").alias(f"side_{name}"), F.col("summary").alias(f"summary_{name}"))

    same = F.col("side_before").eqNullSafe(F.col("side_after")) & F.col("summary_before").eqNullSafe(F.col("summary_after"))
    return (shaped(before, "before").join(shaped(after, "after"), "waybill_no", "full").where(~same)
            .select("waybill_no", "side_before", "summary_before", "side_after", "summary_after"))


def left_out_bill_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Validated rows of bills left out of the run against the validated rows of the chosen ones.

    A charge is matched on waybill and charge type, with the smallest source
    when several have it. It is 'missing' without a match, 'changed' when a
    value differs by more than the tolerance, else 'same'.
    """
    current = (new.where(F.col("waybill_no").isNotNull()).groupBy("waybill_no", "charge_type")
                  .agg(F.min_by(F.struct(*BILLED_VALUES), "source_id").alias("_new")))
    pairs = old.where(F.col("waybill_no").isNotNull()).join(current, ["waybill_no", "charge_type"], "left")
    differs = reduce(or_, [F.coalesce(F.abs(F.col(v) - F.col(f"_new.{v}")) > TOLERANCE, F.lit(False))
                           for v in BILLED_VALUES])
    status = F.when(F.col("_new").isNull(), "missing").when(differs, "changed").otherwise("same")
    values = [c for v in BILLED_VALUES for c in (F.col(v).alias(f"{v}_old"), F.col(f"_new.{v}").alias(f"{v}_new"))]
    return pairs.select("source_id", "waybill_no", "charge_type", *values, status.alias("status"))


# SQL over the rows named before_close, after_close, old_bills and new_bills (DuckDB dialect), used to test the jobs.
COMPARISON_CHANGES_SQL = """
select coalesce(b.waybill_no, a.waybill_no) as waybill_no, b.side as side_before, b.summary as summary_before,
       a.side as side_after, a.summary as summary_after
from (select * from before_close where waybill_no is not null) b
full join (select * from after_close where waybill_no is not null) a on a.waybill_no = b.waybill_no
where b.side is distinct from a.side or b.summary is distinct from a.summary
"""

LEFT_OUT_BILL_CHANGES_SQL = """
select o.source_id, o.waybill_no, o.charge_type, o.unit_price as unit_price_old, n.unit_price as unit_price_new,
       o.chargeable_weight as chargeable_weight_old, n.chargeable_weight as chargeable_weight_new,
       o.n_pieces as n_pieces_old, n.n_pieces as n_pieces_new,
       case when n.source_id is null then 'missing'
            when abs(o.unit_price - n.unit_price) > 0.001 or abs(o.chargeable_weight - n.chargeable_weight) > 0.001
              or abs(o.n_pieces - n.n_pieces) > 0.001 then 'changed'
            else 'same' end as status
from old_bills o left join (
  select * from new_bills where waybill_no is not null
  qualify row_number() over (partition by waybill_no, charge_type order by source_id) = 1) n
  on n.waybill_no = o.waybill_no and n.charge_type = o.charge_type
where o.waybill_no is not null
"""
