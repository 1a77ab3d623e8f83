"""What to do about the bills: amounts to pay or dispute, costs per shipment, freight per consignment group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.aggregates import sum_or_zero
from ledgermatch.operators.audits import listed_elements
from ledgermatch.operators.linking import left_join_on_key
from ledgermatch.operators.normalise import CUSTOMS, FREIGHT

TOLERANCE = 0.001


def charge_amount():
    """What a validated bill row charges: price × weight for freight, the price itself for customs."""
    return F.when(F.col("charge_type") == FREIGHT, F.col("unit_price") * F.col("chargeable_weight")).when(
        F.col("charge_type") == CUSTOMS, F.col("unit_price"))


def bill_payment_split(patched_bills: DataFrame, freight_wide: DataFrame, customs_wide: DataFrame,
                       bill_sources: DataFrame) -> DataFrame:
    """Per bill source, the amounts to pay and those in dispute.

    A freight charge is agreed when its waybill's comparison found no difference, a customs charge when the
    own amount of its week is the same within ``TOLERANCE``. Where several sources bill a waybill for the
    same thing, only the first can be agreed, so that nothing is paid twice. Charges without a waybill, week
    or amount are disputed.
    """
    agreed_waybills = (freight_wide.where(F.col("waybill_no").isNotNull() & F.col("summary").isNull())
                                   .select("waybill_no", F.lit(True).alias("_freight_agreed")))
    own_amounts = (customs_wide.where(F.col("customs_week").isNotNull())
                               .select("customs_week", F.col("amount_own").alias("_own")))
    charges = patched_bills.select("source_id", "waybill_no", "charge_type", "customs_week",
                                   charge_amount().alias("_charge"))
    # a validated source holds one row per waybill and charge type, so these groups have as many rows as sources
    first = (charges.where(F.col("waybill_no").isNotNull()).groupBy("waybill_no", "charge_type")
                    .agg(F.min("source_id").alias("_first")))
    keyed = (charges.where(F.col("waybill_no").isNotNull())
                    .join(first, ["waybill_no", "charge_type"], "left").join(agreed_waybills, "waybill_no", "left"))
    keyed = left_join_on_key(keyed, own_amounts, "customs_week")
    accepted = (F.when(F.col("charge_type") == FREIGHT, F.col("_freight_agreed"))
                 .when(F.col("charge_type") == CUSTOMS, F.abs(F.col("_charge") - F.col("_own")) <= TOLERANCE))
    agreed = F.coalesce(accepted & F.col("_charge").isNotNull() & (F.col("source_id") == F.col("_first")), F.lit(False))
    judged = keyed.select("source_id", "charge_type", "_charge", agreed.alias("_agreed")).unionByName(
        charges.where(F.col("waybill_no").isNull())
               .select("source_id", "charge_type", "_charge", F.lit(False).alias("_agreed")))

    def total(charge_type: str, agreed_ones: bool):
        wanted = (F.col("charge_type") == charge_type) & (F.col("_agreed") == agreed_ones)
        return sum_or_zero(F.when(wanted, F.col("_charge")))

    sums = judged.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_charges"), F.count_if(~F.col("_agreed")).alias("n_disputed"),
        total(FREIGHT, True).alias("freight_agreed"), total(FREIGHT, False).alias("freight_disputed"),
        total(CUSTOMS, True).alias("customs_agreed"), total(CUSTOMS, False).alias("customs_disputed"))
    return (sums.join(bill_sources.select("source_id", "forwarder"), "source_id", "left")
                .select("source_id", "forwarder", "n_charges", "n_disputed", "freight_agreed", "freight_disputed",
                        "customs_agreed", "customs_disputed"))


def shipment_landed_cost(master: DataFrame, relation: DataFrame, bills: DataFrame) -> DataFrame:
    """Each linked shipment's share of its waybill's freight and customs charges, by chargeable weight.

    The first source billing a waybill for a charge counts. A cost is null when the waybill lacks the charge
    or its shipments weigh nothing. The shares of a waybill add up to its charges.
    """
    links = (relation.where(F.col("shipment_no").isNotNull() & F.col("waybill_no").isNotNull())
                     .groupBy("shipment_no").agg(F.min("waybill_no").alias("waybill_no")))
    shipments = master.select("shipment_no", "customs_week", "ship_date", "warehouse_code",
                              "chargeable_weight").join(links, "shipment_no")
    charge = F.struct("source_id", charge_amount().alias("amount"))
    charges = (bills.where(F.col("waybill_no").isNotNull()).groupBy("waybill_no").agg(
        F.min(F.struct("source_id", "forwarder"))["forwarder"].alias("forwarder"),
        F.min(F.when(F.col("charge_type") == FREIGHT, charge))["amount"].alias("_freight"),
        F.min(F.when(F.col("charge_type") == CUSTOMS, charge))["amount"].alias("_customs")))
    weights = shipments.groupBy("waybill_no").agg(F.sum("chargeable_weight").alias("_weight"))

    def share(charge: str):
        return F.try_divide(F.col(charge) * F.col("chargeable_weight"), F.col("_weight"))

    costs = (shipments.join(charges.join(weights, "waybill_no"), "waybill_no")
                      .withColumn("freight_cost", share("_freight"))
                      .withColumn("customs_cost", share("_customs")))
    total = F.when(F.col("freight_cost").isNotNull() | F.col("customs_cost").isNotNull(),
                   F.coalesce("freight_cost", F.lit(0.0)) + F.coalesce("customs_cost", F.lit(0.0)))
    return costs.select("shipment_no", "waybill_no", "forwarder", "customs_week", "ship_date", "warehouse_code",
                        "chargeable_weight", "freight_cost", "customs_cost", total.alias("total_cost"))


MEASURES = ("n_pieces", "chargeable_weight", "estimated_freight")


def _whole_sums():
    """Sums that are null when any of their values is."""
    return [F.when(F.count(m) == F.count(F.lit(1)), F.sum(m)).alias(m) for m in MEASURES]


def consignment_group_reconcile(groups: DataFrame, freight_carrier: DataFrame, master: DataFrame,
                                bills: DataFrame) -> DataFrame:
    """Carrier and own freight per group of waybills connected through shared shipments.

    ``groups`` holds (waybill_no, group_id, group_size). A shipment counts once in its group, however many
    of the group's waybills list it. Groups without rows on either side are left out.
    """
    estimate = (F.col("unit_price") * F.col("chargeable_weight")).alias("estimated_freight")
    of_waybill = groups.select("waybill_no", "group_id")
    carrier = (freight_carrier.select("waybill_no", "n_pieces", "chargeable_weight", estimate)
                              .join(of_waybill, "waybill_no").groupBy("group_id").agg(*_whole_sums()))
    # an empty entry links no waybills, but may still name a ledger row without a number in several groups
    listed = (listed_elements(bills.where(F.col("waybill_no").isNotNull())).distinct()
              .join(of_waybill, "waybill_no").select("shipment_no", "group_id").distinct())
    own = (master.select("shipment_no", "n_pieces", "chargeable_weight", estimate)
                 .join(listed, "shipment_no").groupBy("group_id").agg(*_whole_sums()))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_waybills"))
    sides = [df.select("group_id", F.lit(True).alias(f"_{side}"), *[F.col(m).alias(f"{m}_{side}") for m in MEASURES])
             for side, df in (("carrier", carrier), ("own", own))]
    differing = F.filter(F.array(*[
        F.when(F.abs(F.col(f"{m}_carrier") - F.col(f"{m}_own")) > TOLERANCE, F.lit(m)) for m in MEASURES]),
        lambda x: x.isNotNull())
    side = (F.when(F.col("_own").isNull(), "carrier").when(F.col("_carrier").isNull(), "own").otherwise("both"))
    return (sides[0].join(sides[1], "group_id", "full").join(sizes, "group_id")
                    .select("group_id", "n_waybills", side.alias("side"),
                            *[f"{m}_{s}" for m in MEASURES for s in ("carrier", "own")], differing.alias("differing")))


# SQL statements of the same rules (DuckDB dialect), used to test the jobs. They read the stages of
# ``plans.pipeline`` and ``shipment_master``.
BILL_PAYMENT_SPLIT_SQL = """
with charges as (
  select b.*, case when charge_type = 'freight' then unit_price * chargeable_weight else unit_price end as charge
  from patched_bills b),
judged as (
  select c.*, coalesce(c.charge is not null
    and c.source_id = (select min(o.source_id) from patched_bills o
                       where o.waybill_no = c.waybill_no and o.charge_type = c.charge_type)
    and case when c.charge_type = 'freight'
             then c.waybill_no in (select waybill_no from freight_carrier_wide
                                   where summary is null and waybill_no is not null)
             else exists (select 1 from customs_carrier_wide w
                          where w.customs_week = c.customs_week and abs(w.amount_own - c.charge) <= 0.001) end,
    false) as agreed
  from charges c)
select j.source_id, any_value(s.forwarder) as forwarder, count(*) as n_charges,
       count(*) filter (where not agreed) as n_disputed,
       coalesce(sum(charge) filter (where agreed and charge_type = 'freight'), 0.0) as freight_agreed,
       coalesce(sum(charge) filter (where not agreed and charge_type = 'freight'), 0.0) as freight_disputed,
       coalesce(sum(charge) filter (where agreed and charge_type = 'customs'), 0.0) as customs_agreed,
       coalesce(sum(charge) filter (where not agreed and charge_type = 'customs'), 0.0) as customs_disputed
from judged j join bill_sources s on s.source_id = j.source_id
group by j.source_id
"""

SHIPMENT_LANDED_COST_SQL = """
with linked as (
  select m.shipment_no, r.waybill_no, m.customs_week, m.ship_date, m.warehouse_code, m.chargeable_weight
  from shipment_master m
  join (select shipment_no, min(waybill_no) as waybill_no from relation group by shipment_no) r
    on r.shipment_no = m.shipment_no
  where r.waybill_no is not null),
ranked as (
  select *, row_number() over (partition by waybill_no, charge_type order by source_id) as of_type,
         row_number() over (partition by waybill_no order by source_id, forwarder) as of_all
  from bills_validated),
shares as (
  select l.*, b.forwarder,
         f.unit_price * f.chargeable_weight * l.chargeable_weight
           / nullif(sum(l.chargeable_weight) over (partition by l.waybill_no), 0) as freight_cost,
         c.unit_price * l.chargeable_weight
           / nullif(sum(l.chargeable_weight) over (partition by l.waybill_no), 0) as customs_cost
  from linked l
  join ranked b on b.waybill_no = l.waybill_no and b.of_all = 1
  left join ranked f on f.waybill_no = l.waybill_no and f.charge_type = 'freight' and f.of_type = 1
  left join ranked c on c.waybill_no = l.waybill_no and c.charge_type = 'customs' and c.of_type = 1)
select shipment_no, waybill_no, forwarder, customs_week, ship_date, warehouse_code, chargeable_weight,
       freight_cost, customs_cost,
       case when freight_cost is not null or customs_cost is not null
            then coalesce(freight_cost, 0) + coalesce(customs_cost, 0) end as total_cost
from shares
"""
