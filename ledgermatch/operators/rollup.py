"""Roll both sides up to comparable tables.

* freight: one row per waybill on each side;
* customs: one row per customs week on each side.

"First" picks follow the row order (source, first row number) of the inputs.
Lists of shipments are built in two aggregation steps (distinct pairs first). The
waybills of a customs week stay a table of (week, waybill) pairs, from which the
week's row follows; their text is built only where it is written out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.aggregates import first_non_null, rollup_with_list
from ledgermatch.functions.sqltext import sql_first, sql_seq
from ledgermatch.operators.normalise import CUSTOMS, FREIGHT
from ledgermatch.operators.validate import CUSTOMS_SPEC, FREIGHT_SPEC, seq_key

FREIGHT_COLUMNS = FREIGHT_SPEC.names
CUSTOMS_COLUMNS = CUSTOMS_SPEC.names

#: Longest text of a week's waybills; one task holds it whole.
MAX_LIST_CHARS = 1 << 28


def _order():
    return ["source_id", seq_key("first_seq_no")]


def freight_bill_side(bills: DataFrame) -> DataFrame:
    """Carrier freight charges, one row per waybill (null waybill is one group).

    Works on validated or patched bill rows alike: the customs week added by
    patching is not used here, and patching keeps every row and value.
    """
    order = _order()
    firsts = [first_non_null(c, order).alias(c) for c in FREIGHT_COLUMNS if c != "waybill_no"]
    return (bills.where(F.col("charge_type") == FREIGHT)
                 .groupBy("waybill_no").agg(*firsts)
                 .select(*FREIGHT_COLUMNS))


def freight_own_side(patched_shipments: DataFrame) -> DataFrame:
    """Own shipments, one row per waybill: pieces and weight summed, shipments listed."""
    ordered = patched_shipments.withColumn("_seq", seq_key("first_seq_no"))
    return rollup_with_list(ordered, ["waybill_no"], "shipment_no", ["source_id", "_seq"],
                            firsts=["unit_price", "ship_date", "warehouse_code", "forwarder"],
                            sums=["n_pieces", "chargeable_weight"], list_out="shipment_nos").select(*FREIGHT_COLUMNS)


def left_join_null_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join two one-row-per-key results on ``key``, null key matching null key."""
    right = right.withColumnRenamed(key, "_right_key")
    return left.join(right, F.col(key).eqNullSafe(F.col("_right_key")), "left").drop("_right_key")


def _week_waybills(rows: DataFrame, amount: str, charged) -> DataFrame:
    """One row per customs week and waybill, with what the waybill adds to the week.

    ``place`` is the pair's first row; ``forwarder`` and ``amount`` hold the first value of the rows that
    are ``charged``, with its place, and ``charged`` tells whether there are such rows.
    """
    place = [F.col("source_id"), seq_key("first_seq_no").alias("seq_no")]

    def first(c: str):
        return F.min(F.when(charged & F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("value"))))

    return (rows.groupBy("customs_week", "waybill_no")
                .agg(F.min(F.struct(*place)).alias("place"), F.max(charged).alias("charged"),
                     first("forwarder").alias("forwarder"), first(amount).alias("amount")))


def customs_bill_waybills(patched_bills: DataFrame) -> DataFrame:
    """The waybills of each customs week on carrier bills; only customs charges give amounts."""
    return _week_waybills(patched_bills, "unit_price", F.col("charge_type").eqNullSafe(CUSTOMS))


def customs_own_waybills(patched_shipments: DataFrame) -> DataFrame:
    """The waybills of each customs week in the own ledgers."""
    return _week_waybills(patched_shipments, "customs_fee", F.lit(True))


def customs_weeks(pairs: DataFrame, list_null_week: bool) -> DataFrame:
    """One row per charged customs week: forwarder, amount and the length of its list of waybills.

    ``list_chars`` is null for weeks without a list: those with a null waybill, and the null week unless
    ``list_null_week``.
    """
    complete = F.count_if(F.col("waybill_no").isNull()) == 0
    if not list_null_week:
        complete &= F.col("customs_week").isNotNull()
    return (pairs.groupBy("customs_week")
                 .agg(F.min("forwarder")["value"].alias("forwarder"), F.min("amount")["value"].alias("amount"),
                      F.when(complete, F.sum(F.length("waybill_no") + 1)).alias("list_chars"),
                      F.max("charged").alias("_charged"))
                 .where("_charged").drop("_charged"))


def listed_waybills(pairs: DataFrame, weeks: DataFrame) -> DataFrame:
    """The pairs of all weeks that have a list of waybills, with the columns of their week."""
    listed = weeks.where(F.col("list_chars").isNotNull()).withColumnRenamed("customs_week", "_week")
    return (pairs.select("customs_week", "waybill_no", "place")
                 .join(listed, F.col("customs_week").eqNullSafe(F.col("_week"))).drop("_week"))


def waybill_texts(pairs: DataFrame, weeks: DataFrame) -> DataFrame:
    """(customs_week, waybill_nos): the distinct waybills of each week as one text, by first row.

    Fails, naming the week, where the text would be longer than ``MAX_LIST_CHARS``.
    """
    too_long = F.raise_error(F.format_string(
        f"the waybills of customs week %s take %d characters, more than the {MAX_LIST_CHARS} of one text",
        "customs_week", "list_chars"))
    waybill = F.when(F.col("list_chars") > MAX_LIST_CHARS, too_long).otherwise(F.col("waybill_no"))
    items = F.array_sort(F.collect_list(F.struct("place", waybill.alias("waybill_no"))))
    return (listed_waybills(pairs, weeks).groupBy("customs_week")
            .agg(F.array_join(F.transform(items, lambda x: x["waybill_no"]), ",").alias("waybill_nos")))


def with_waybill_texts(pairs: DataFrame, weeks: DataFrame) -> DataFrame:
    """The rows of a customs side as written out: each week with the text of its waybills."""
    return left_join_null_safe(weeks, waybill_texts(pairs, weeks), "customs_week").select(*CUSTOMS_COLUMNS)


# SQL statements of the same rules (DuckDB dialect), used to test the jobs.
_ORDER = f"source_id, {sql_seq('first_seq_no')}"


def _sql_distinct_list(table: str, group: str, value: str, where: str = "true") -> str:
    """Per group: the distinct values in order of first appearance, and whether one is null."""
    return f"""
select {group}, bool_or({value} is null) as has_null,
       string_agg({value}, ',' order by src, sq, {value}) as items
from (select {group}, {value}, source_id as src, {sql_seq('first_seq_no')} as sq,
             row_number() over (partition by {group}, {value} order by source_id, {sql_seq('first_seq_no')}) as rn
      from {table} where {where}) t
where rn = 1
group by {group}"""


FREIGHT_CARRIER_SQL = f"""
select waybill_no,
       {sql_first('shipment_nos', _ORDER)} as shipment_nos, {sql_first('ship_date', _ORDER)} as ship_date,
       {sql_first('warehouse_code', _ORDER)} as warehouse_code, {sql_first('forwarder', _ORDER)} as forwarder,
       {sql_first('n_pieces', _ORDER)} as n_pieces, {sql_first('unit_price', _ORDER)} as unit_price,
       {sql_first('chargeable_weight', _ORDER)} as chargeable_weight
from bills_validated where charge_type = 'freight' group by waybill_no
"""

FREIGHT_OWN_SQL = f"""
select m.waybill_no, l.items as shipment_nos, m.ship_date, m.warehouse_code, m.forwarder, m.n_pieces,
       m.unit_price, m.chargeable_weight
from (select waybill_no, coalesce(sum(n_pieces), 0.0) as n_pieces,
             coalesce(sum(chargeable_weight), 0.0) as chargeable_weight,
             {sql_first('unit_price', _ORDER)} as unit_price, {sql_first('ship_date', _ORDER)} as ship_date,
             {sql_first('warehouse_code', _ORDER)} as warehouse_code, {sql_first('forwarder', _ORDER)} as forwarder
      from patched_shipments group by waybill_no) m
left join ({_sql_distinct_list('patched_shipments', 'waybill_no', 'shipment_no')}) l
  on l.waybill_no is not distinct from m.waybill_no
"""

CUSTOMS_CARRIER_SQL = f"""
select m.customs_week, case when l.has_null then null else l.items end as waybill_nos, m.forwarder, m.amount
from (select customs_week, {sql_first('forwarder', _ORDER)} as forwarder, {sql_first('unit_price', _ORDER)} as amount
      from patched_bills where charge_type = 'customs' group by customs_week) m
left join ({_sql_distinct_list('patched_bills', 'customs_week', 'waybill_no', 'customs_week is not null')}) l
  on l.customs_week = m.customs_week
"""

CUSTOMS_OWN_SQL = f"""
select m.customs_week, case when l.has_null then null else l.items end as waybill_nos, m.forwarder, m.amount
from (select customs_week, {sql_first('forwarder', _ORDER)} as forwarder,
             {sql_first('customs_fee', _ORDER)} as amount
      from patched_shipments group by customs_week) m
left join ({_sql_distinct_list('patched_shipments', 'customs_week', 'waybill_no')}) l
  on l.customs_week is not distinct from m.customs_week
"""
