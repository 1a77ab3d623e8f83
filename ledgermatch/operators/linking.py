"""Linking carrier waybills and own shipments.

Carrier bills name their shipments in a free-text list; the ledger names each
shipment's customs week. The relation gives every shipment named on a bill the
first waybill naming it, and the ledger rows of that shipment. Both sides are
then patched: shipments get their waybill, bills get their customs week.

Scale notes: the exploded shipment lists are the only row multiplier, so the
bill rows are pruned to the few columns needed before exploding; per-element
picks use partial aggregation, so a hot element (e.g. an empty list entry) is
reduced map-side; rows whose join key is null never match and are set aside
before a join instead of piling into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.aggregates import first_non_null
from ledgermatch.functions.sqltext import sql_first, sql_seq
from ledgermatch.operators.validate import seq_key

RELATION_COLUMNS = ["shipment_no", "waybill_no", "forwarder", "customs_week", "ledger_source_id",
                    "ledger_first_seq_no"]


def left_join_on_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on one key with the null-key rows of ``left`` kept aside.

    Null never equals null, so those rows get nulls from ``right``; splitting
    them off keeps them from skewing one shuffle partition.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.where(F.col(key).isNull())
    for c in right_cols:
        unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return matched.unionByName(unmatched.select(*matched.columns))


def shipment_elements(bills: DataFrame) -> DataFrame:
    """(bill row order, waybill, forwarder, element) for every list element.

    Lists are split at ','; empty elements are kept and a null list gives one
    null element.
    """
    return (bills.select("source_id", "first_seq_no", "waybill_no", "forwarder",
                         F.explode_outer(F.split("shipment_nos", ",")).alias("shipment_no")))


def first_waybill_per_shipment(bills: DataFrame) -> DataFrame:
    """Per distinct non-null element: first non-null waybill and forwarder in bill order.

    Charges of one waybill repeat its list, so each list is split once, at its first row.
    """
    order = ["source_id", seq_key("first_seq_no")]
    lists = (bills.where(F.col("shipment_nos").isNotNull()).groupBy("waybill_no", "forwarder", "shipment_nos")
                  .agg(F.min(F.struct("source_id", order[1].alias("first_seq_no"))).alias("_first"))
                  .select("waybill_no", "forwarder", "shipment_nos", "_first.*"))
    return (shipment_elements(lists)
            .where(F.col("shipment_no").isNotNull())
            .groupBy("shipment_no")
            .agg(first_non_null("waybill_no", order).alias("waybill_no"),
                 first_non_null("forwarder", order).alias("forwarder")))


def build_relation(bills: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipment → (first waybill, forwarder, ledger week, ledger row).

    One row per element and matching validated shipment row: a shipment in k
    ledger sources gives k rows; elements without a ledger row are dropped.
    """
    ledger = shipments.select("shipment_no", "customs_week",
                              F.col("source_id").alias("ledger_source_id"),
                              F.col("first_seq_no").alias("ledger_first_seq_no"))
    return (first_waybill_per_shipment(bills)
            .join(ledger.where(F.col("shipment_no").isNotNull()), "shipment_no", "inner")
            .select(*RELATION_COLUMNS))


def patch_shipments(shipments: DataFrame, relation: DataFrame) -> DataFrame:
    """Validated shipments with their waybill and forwarder from the relation.

    Every relation row meets every shipment row of the same number, so a
    shipment in k ledger sources appears k×k times (the own-side sums count it
    that often). Shipments not in the relation are absent.
    """
    rel = relation.select("shipment_no", "waybill_no", "forwarder")
    ship = shipments.where(F.col("shipment_no").isNotNull())
    return (rel.join(ship, "shipment_no", "inner")
               .select("shipment_no", "waybill_no", "forwarder", "source_id", "customs_week", "ship_date",
                       "warehouse_code", "n_pieces", "chargeable_weight", "unit_price", "customs_fee",
                       "first_seq_no"))


def week_per_waybill(relation: DataFrame) -> DataFrame:
    """First non-null customs week per waybill, in ledger row order."""
    order = ["ledger_source_id", seq_key("ledger_first_seq_no")]
    return (relation.where(F.col("waybill_no").isNotNull())
                    .groupBy("waybill_no")
                    .agg(first_non_null("customs_week", order).alias("customs_week")))


def patch_bills(bills: DataFrame, relation: DataFrame) -> DataFrame:
    """Validated bill rows with the customs week of their waybill (or null)."""
    return left_join_on_key(bills, week_per_waybill(relation), "waybill_no").select(
        "source_id", "waybill_no", "charge_type", "shipment_nos", "ship_date", "warehouse_code", "n_pieces",
        "forwarder", "chargeable_weight", "unit_price", "first_seq_no", "customs_week")


# SQL statements of the same rules (DuckDB dialect), used to test the jobs.
_BILL_ORDER = f"source_id, {sql_seq('first_seq_no')}"

RELATION_SQL = f"""
select e.shipment_no, e.waybill_no, e.forwarder, s.customs_week,
       s.source_id as ledger_source_id, s.first_seq_no as ledger_first_seq_no
from (select shipment_no, {sql_first('waybill_no', _BILL_ORDER)} as waybill_no,
             {sql_first('forwarder', _BILL_ORDER)} as forwarder
      from (select source_id, first_seq_no, waybill_no, forwarder,
                   unnest(string_split(shipment_nos, ',')) as shipment_no
            from bills_validated where shipment_nos is not null) x
      group by shipment_no) e
join shipments_validated s on s.shipment_no = e.shipment_no
"""

PATCHED_SHIPMENTS_SQL = """
select r.shipment_no, r.waybill_no, r.forwarder, s.source_id, s.customs_week, s.ship_date, s.warehouse_code,
       s.n_pieces, s.chargeable_weight, s.unit_price, s.customs_fee, s.first_seq_no
from relation r join shipments_validated s on s.shipment_no = r.shipment_no
"""

PATCHED_BILLS_SQL = f"""
select b.source_id, b.waybill_no, b.charge_type, b.shipment_nos, b.ship_date, b.warehouse_code, b.n_pieces,
       b.forwarder, b.chargeable_weight, b.unit_price, b.first_seq_no, w.customs_week
from bills_validated b left join (
  select waybill_no,
         {sql_first('customs_week', 'ledger_source_id, ' + sql_seq('ledger_first_seq_no'))} as customs_week
  from relation where waybill_no is not null group by waybill_no) w on w.waybill_no = b.waybill_no
"""
