"""Billed shipment numbers that miss a ledger shipment by one typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.audits import listed_elements


def _shortened(numbers: DataFrame, name: str) -> DataFrame:
    """(name, rest, place, left_out): every number whole, at place 0, and without each of its characters."""
    number = F.col(name)
    without = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: F.struct(
        F.concat(number.substr(F.lit(1), i - 1), number.substr(i + 1, F.length(number))).alias("rest"),
        i.alias("place"), number.substr(i, F.lit(1)).alias("left_out")))
    whole = F.array(F.struct(number.alias("rest"), F.lit(0).alias("place"), F.lit("").alias("left_out")))
    return numbers.select(name, F.inline(F.concat(whole, without)))


def mistyped_shipment_links(master: DataFrame, bills: DataFrame) -> DataFrame:
    """Pairs of a listed number that no ledger knows and a ledger shipment that no bill lists, one error apart.

    An error is one character replaced, inserted or deleted, or two neighbouring ones swapped. Numbers one
    error apart are equal once the character in question is left out, so they are found by an equi-join
    on the shortened numbers. Empty numbers take no part.
    """
    elements = listed_elements(bills).where(F.col("shipment_no") != "")
    known = master.where(F.col("shipment_no") != "").select("shipment_no").distinct()
    listed = elements.select("shipment_no").distinct()
    lost = listed.join(known, "shipment_no", "left_anti").withColumnRenamed("shipment_no", "listed_no")
    a = _shortened(lost, "listed_no").alias("a")
    b = _shortened(known.join(listed, "shipment_no", "left_anti"), "shipment_no").alias("b")
    place, other = F.col("a.place"), F.col("b.place")
    one_longer = (place == 0) != (other == 0)
    replaced = (place > 0) & (place == other)
    swapped = (place > 0) & (other > 0) & (F.abs(place - other) == 1) & (F.col("a.left_out") == F.col("b.left_out"))
    pairs = (a.join(b, (F.col("a.rest") == F.col("b.rest")) & (one_longer | replaced | swapped))
              .select("listed_no", "shipment_no").distinct())
    counts = pairs.groupBy("listed_no").agg(F.count(F.lit(1)).alias("n_candidates"))
    waybills = (elements.withColumnRenamed("shipment_no", "listed_no").join(counts, "listed_no")
                        .groupBy("listed_no", "n_candidates")
                        .agg(F.array_sort(F.collect_set("waybill_no")).alias("waybill_nos")))
    return pairs.join(waybills, "listed_no").select("listed_no", "shipment_no", "waybill_nos", "n_candidates")
