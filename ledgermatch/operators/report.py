"""Per-waybill difference report over the freight and customs comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["forwarder", "waybill_no", "source", "ship_date", "shipment_nos", "warehouse_code",
                  "unit_price", "n_pieces", "chargeable_weight", "estimated_freight", "customs_fee",
                  "freight_diff", "customs_diff"]


def estimated_freight(unit_price, weight):
    """Unit price × chargeable weight (null when either is null)."""
    return F.col(unit_price) * F.col(weight)


def difference_report(freight_long: DataFrame, customs_waybills: DataFrame) -> DataFrame:
    """Waybill rows where the freight or the customs comparison found a difference.

    ``customs_waybills`` holds (waybill_no, source, amount, summary), each customs
    row once for every waybill of its week (its fee is not allocated). It is
    matched with the freight rows on (waybill, source). Rows
    without a freight match keep the freight columns null, waybill and source
    included. Freight rows with a null waybill never match and are joined
    apart.
    """
    f = freight_long.select(
        "forwarder", "waybill_no", "source", "ship_date", "shipment_nos", "warehouse_code", "unit_price",
        "n_pieces", "chargeable_weight", F.col("summary").alias("freight_diff"))
    # a waybill text that names several, with commas, counts for each
    c = customs_waybills.select(F.explode(F.split("waybill_no", ",")).alias("_c_waybill"),
                                F.col("source").alias("_c_source"),
                                F.col("amount").alias("customs_fee"),
                                F.col("summary").alias("customs_diff"))
    keyed = f.where(F.col("waybill_no").isNotNull())
    matched = keyed.join(c, (keyed["waybill_no"] == c["_c_waybill"]) & (keyed["source"] == c["_c_source"]), "full")
    null_rows = (f.where(F.col("waybill_no").isNull())
                  .withColumn("_c_waybill", F.lit(None).cast("string"))
                  .withColumn("_c_source", F.lit(None).cast("string"))
                  .withColumn("customs_fee", F.lit(None).cast("double"))
                  .withColumn("customs_diff", F.lit(None).cast("string")))
    both = matched.unionByName(null_rows.select(*matched.columns))
    return (both.where(F.col("freight_diff").isNotNull() | F.col("customs_diff").isNotNull())
                .withColumn("estimated_freight", estimated_freight("unit_price", "chargeable_weight"))
                .select(*REPORT_COLUMNS))


# SQL statement of the same rules (DuckDB dialect), used to test the jobs.
# Reads the freight and customs long results as ``freight_long`` and ``customs_long``.
DIFFERENCE_REPORT_SQL = """
select f.forwarder, f.waybill_no, f.source, f.ship_date, f.shipment_nos, f.warehouse_code, f.unit_price,
       f.n_pieces, f.chargeable_weight, f.unit_price * f.chargeable_weight as estimated_freight,
       c.amount as customs_fee, f.summary as freight_diff, c.summary as customs_diff
from freight_long f full outer join (
  select unnest(string_split(waybill_nos, ',')) as waybill_no, source, amount, summary
  from customs_long where waybill_nos is not null) c
  on f.waybill_no = c.waybill_no and f.source = c.source
where f.summary is not null or c.summary is not null
"""
