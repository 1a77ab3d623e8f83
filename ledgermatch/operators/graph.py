"""Connected groups: a general function, and waybills connected through shared shipments.

``connected_components`` works by alternating stars: in the first half of a
round every node hands its larger neighbours to the smallest node it knows, in
the second half it hands over its smaller ones. Links only move towards smaller
nodes and a long chain shrinks by a factor each round, so the rounds grow with
the logarithm of the longest chain. A round is two aggregations with map-side
minimums and two joins, whose busy keys adaptive execution can split; links are
checkpointed each round so the plan does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import work_dir


def _star_round(links: DataFrame) -> DataFrame:
    """One round over distinct links (a, b) with a > b; keeps the groups and brings them closer to stars."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    return (larger.join(least, "a")
                  .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                  .select("l.*").where("a > b").distinct())


def connected_components(links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node that a link (a, b) names with another; component: the smallest node.

    Links may repeat and stand in either direction; those with a null end or of a node to itself join
    nothing. ``max_rounds`` raises an error when the groups need more rounds.
    """
    work_dir(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.expr("a <> b").alias("_two"))
                  .where("_two").select("a", "b").distinct().checkpoint())
    mark = F.struct(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"))
    before, rounds = links.agg(mark).head()[0], 0
    while before[0]:
        if max_rounds is not None and rounds == max_rounds:
            raise RuntimeError(f"the groups are not complete after {max_rounds} rounds")
        links, rounds = _star_round(links).checkpoint(), rounds + 1
        after = links.agg(mark).head()[0]
        if after == before:
            break
        before = after
    smallest = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)


def waybill_edges(bills: DataFrame) -> DataFrame:
    """Distinct (waybill, shipment) links of bill rows with a waybill; empty entries skipped."""
    return (bills.where(F.col("waybill_no").isNotNull())
                 .select(F.col("waybill_no").alias("w"), F.explode(F.split("shipment_nos", ",")).alias("e"))
                 .where(F.col("e") != "")
                 .distinct())


def waybill_components(bills: DataFrame, max_rounds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(labels per waybill, links): every waybill's label is the smallest waybill of its group.

    Waybills sharing a shipment are linked through the smallest of them, so a shipment named by very
    many waybills gives one link for each, not one for each pair.
    """
    work_dir(bills.sparkSession)
    edges = waybill_edges(bills).checkpoint()
    first = edges.groupBy("e").agg(F.min("w").alias("b"))
    found = connected_components(edges.join(first, "e").select(F.col("w").alias("a"), "b"), max_rounds)
    labels = (bills.where(F.col("waybill_no").isNotNull()).select(F.col("waybill_no").alias("w")).distinct()
                   .join(found.withColumnRenamed("node", "w"), "w", "left")
                   .select("w", F.coalesce("component", "w").alias("label")))
    return labels, edges


def waybill_groups(bills: DataFrame) -> DataFrame:
    """One row per waybill: its group (smallest waybill), group size and distinct shipments."""
    labels, edges = waybill_components(bills)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    shipments = (edges.join(labels, "w").select("label", "e").distinct()
                      .groupBy("label").agg(F.count(F.lit(1)).alias("n_shipments")))
    return (labels.join(sizes, "label")
                  .join(shipments, "label", "left")
                  .select(F.col("w").alias("waybill_no"), F.col("label").alias("group_id"),
                          "group_size", F.coalesce(F.col("n_shipments"), F.lit(0)).cast("bigint").alias("n_shipments")))
