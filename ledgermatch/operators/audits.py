"""Audit reports: what the reconciliation silently drops, doubles or keeps only once.

Each report is a DataFrame job over the raw tables or a stage of the plan:

* late rows – bill and ledger rows that arrived more than 30 days after their date;
* unparsed values – raw values present in a file that normalising turns into null;
* duplicates – rows delivered more than once;
* unit labels – every price-unit text with the charge type it maps to;
* shipment master – one row per shipment over all ledger files;
* link audits – shipments never billed, billed on several waybills, in several
  ledgers; bills without customs week; prices and fees the roll-ups keep once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.aggregates import first_non_null, sum_or_zero
from ledgermatch.functions.dates import month_day_date, strict_date
from ledgermatch.functions.numbers import plain_decimal
from ledgermatch.functions.sqltext import sql_first, sql_plain_decimal, sql_seq, sql_strict_date, sql_trim
from ledgermatch.functions.text import split_first, trim_spaces
from ledgermatch.operators.linking import first_waybill_per_shipment
from ledgermatch.operators.normalise import (
    DDD_FEE_PATTERN,
    DDD_FREIGHT_PATTERN,
    JYD_DATE_SQL,
    ledger_week,
    normalise_ledger,
    ts_charge_type,
    wb_charge_type,
)
from ledgermatch.operators.rollup import left_join_null_safe
from ledgermatch.operators.validate import seq_key
from ledgermatch.sources.manifest import WB_FAMILY, attach_sources
from ledgermatch.sources.tables import TableSet

LATE_DAYS = 30

# Per bill table: the layouts stored in it and the parsed ship date of a raw row.
BILL_TABLES = {
    "wb_bill_lines": (WB_FAMILY, lambda: strict_date(F.col("ship_date"), "/")),
    "ts_bill_lines": (("ts",), lambda: strict_date(F.col("ship_date"), "-")),
    "ddd_bill_lines": (("ddd",), lambda: strict_date(F.col("checkin_date"), "-")),
    "jyd_bill_lines": (("jyd",), lambda: month_day_date(F.col("checkin_date"), F.col("bill_year"))),
}


def _late(ship_date: Column, loaded_at: Column) -> tuple[Column, Column]:
    """(is late, whole days from the ship date to the date of loading)."""
    start = ship_date.cast("timestamp_ntz")
    is_late = loaded_at.cast("timestamp_ntz") > start + F.expr(f"INTERVAL {LATE_DAYS} DAYS")
    return is_late, F.datediff(loaded_at.cast("timestamp_ntz").cast("date"), ship_date)


def late_bill_lines(tables: TableSet) -> DataFrame:
    """Carrier bill rows that reached the company more than 30 days after their ship date."""
    parts = []
    for table, (layouts, date_of) in BILL_TABLES.items():
        lines = attach_sources(tables.table(table), tables, layouts)
        seq = F.col("seq_no") if "seq_no" in lines.columns else F.lit(None)
        dated = lines.select("layout", "source_id", seq.cast("int").alias("seq_no"),
                             trim_spaces(F.col("waybill_no")).alias("waybill_no"),
                             date_of().alias("ship_date"), "loaded_at")
        is_late, days = _late(F.col("ship_date"), F.col("loaded_at"))
        parts.append(dated.where(F.col("ship_date").isNotNull() & is_late)
                          .withColumn("days_late", days.cast("int"))
                          .withColumn("loaded_at", F.col("loaded_at").cast("timestamp")))
    return reduce(DataFrame.unionByName, parts)


def late_ledger_rows(tables: TableSet) -> DataFrame:
    """Own-ledger rows entered more than 30 days after their pickup date."""
    rows = normalise_ledger(tables, ("loaded_at",))
    is_late, days = _late(F.col("ship_date"), F.col("loaded_at"))
    return (rows.where(F.col("ship_date").isNotNull() & is_late)
                .select("source_id", "seq_no", "shipment_no", "customs_week", "ship_date",
                        F.col("loaded_at").cast("timestamp").alias("loaded_at"), days.cast("int").alias("days_late")))


def _present(raw: Column) -> Column:
    """A raw text that is there: not null and not empty after trimming spaces."""
    return raw.isNotNull() & (trim_spaces(raw) != "")


def _unparsed(df: DataFrame, keys: list[Column], checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """One row per input row and field whose raw text is present but parses to null."""
    items = F.array(*[F.struct(F.lit(name).alias("field"), raw.cast("string").alias("raw_value"),
                               (_present(raw) & parsed.isNull()).alias("failed"))
                      for name, raw, parsed in checks])
    return (df.select(*keys, F.explode(F.filter(items, lambda x: x["failed"])).alias("_f"))
              .select(*[k for k in df.select(*keys).columns], F.col("_f.field").alias("field"),
                      F.col("_f.raw_value").alias("raw_value")))


def unparsed_bill_values(tables: TableSet) -> DataFrame:
    """Carrier bill values present in the file that normalising turns into null."""
    def keys(seq: Column) -> list[Column]:
        return [F.col("layout"), F.col("source_id"), seq.cast("int").alias("seq_no"),
                trim_spaces(F.col("waybill_no")).alias("waybill_no")]

    wb = attach_sources(tables.table("wb_bill_lines"), tables, WB_FAMILY)
    price_text, _ = split_first(F.col("unit_price"), "/")
    parts = [_unparsed(wb, keys(F.col("seq_no")), [
        ("ship_date", F.col("ship_date"), strict_date(F.col("ship_date"), "/")),
        ("unit_price", F.col("unit_price"), plain_decimal(price_text)),
    ])]
    ts = attach_sources(tables.table("ts_bill_lines"), tables, ["ts"])
    parts.append(_unparsed(ts, keys(F.col("seq_no")), [
        ("ship_date", F.col("ship_date"), strict_date(F.col("ship_date"), "-"))]))
    ddd = attach_sources(tables.table("ddd_bill_lines"), tables, ["ddd"])
    formula = F.col("formula")
    yields = formula.rlike(DDD_FREIGHT_PATTERN) | formula.rlike(DDD_FEE_PATTERN)
    parts.append(_unparsed(ddd, keys(F.col("seq_no")), [
        ("ship_date", F.col("checkin_date"), strict_date(F.col("checkin_date"), "-")),
        ("formula", formula, F.when(yields, F.lit(True))),
    ]))
    jyd = attach_sources(tables.table("jyd_bill_lines"), tables, ["jyd"])
    parts.append(_unparsed(jyd, keys(F.lit(None)), [
        ("ship_date", F.col("checkin_date"), month_day_date(F.col("checkin_date"), F.col("bill_year")))]))
    return reduce(DataFrame.unionByName, parts)


def unparsed_ledger_values(tables: TableSet) -> DataFrame:
    """Own-ledger values present in the file that normalising turns into null."""
    lines = attach_sources(tables.ledger_lines, tables, ["ledger"])
    keys = [F.col("source_id"), F.col("seq_no"), trim_spaces(F.col("shipment_no")).alias("shipment_no")]
    return _unparsed(lines, keys, [
        ("customs_week", F.col("customs_week"), ledger_week(F.col("customs_week"), F.col("bill_year"))),
        ("customs_fee", F.col("customs_fee"), plain_decimal(F.col("customs_fee"))),
        ("pickup_date", F.col("pickup_date"), strict_date(F.col("pickup_date"), "-/")),
    ])


def _duplicates(lines: DataFrame, name_col: str, has_seq: bool) -> DataFrame:
    cols = [c for c in lines.columns if c not in ("seq_no", "layout", "_src_forwarder", "bill_year")]
    first = F.min("seq_no").cast("int") if has_seq else F.lit(None).cast("int")
    return (lines.groupBy(*cols, "layout")
                 .agg(F.count(F.lit(1)).alias("n_copies"), first.alias("first_seq_no"))
                 .where(F.col("n_copies") >= 2)
                 .select("layout", "source_id", F.col(name_col), "n_copies", "first_seq_no"))


def duplicate_bill_rows(tables: TableSet) -> DataFrame:
    """Groups of bill rows equal in every column except the row number (nulls equal)."""
    parts = []
    for table, (layouts, _) in BILL_TABLES.items():
        lines = attach_sources(tables.table(table), tables, layouts)
        parts.append(_duplicates(lines, "waybill_no", "seq_no" in tables.table(table).columns))
    return reduce(DataFrame.unionByName, parts)


def duplicate_ledger_rows(tables: TableSet) -> DataFrame:
    """Groups of ledger rows equal in every column except the row number."""
    lines = attach_sources(tables.ledger_lines, tables, ["ledger"])
    return _duplicates(lines, "shipment_no", True).drop("layout")


def unit_label_audit(tables: TableSet) -> DataFrame:
    """Every price-unit text of the bills with the charge type its layout maps it to."""
    wb = attach_sources(tables.table("wb_bill_lines"), tables, WB_FAMILY)
    _, unit = split_first(F.col("unit_price"), "/")
    wb_units = wb.select("layout", unit.alias("unit"))
    ts = attach_sources(tables.table("ts_bill_lines"), tables, ["ts"]).select("layout", "unit")
    counted = wb_units.unionByName(ts).groupBy("layout", "unit").agg(F.count(F.lit(1)).alias("n_rows"))
    charge = F.when(F.col("layout") == "ts", ts_charge_type(F.col("unit"))).otherwise(wb_charge_type(F.col("unit")))
    return counted.select("layout", "unit", charge.alias("charge_type"), "n_rows")


def shipment_master(tables: TableSet) -> DataFrame:
    """One row per shipment over all chosen ledger files, validated after the union."""
    rows = normalise_ledger(tables)
    order = ["source_id", seq_key("seq_no")]
    return (rows.groupBy("shipment_no")
                .agg(first_non_null("customs_week", order).alias("customs_week"),
                     first_non_null("ship_date", order).alias("ship_date"),
                     first_non_null("warehouse_code", order).alias("warehouse_code"),
                     sum_or_zero("n_pieces").alias("n_pieces"),
                     sum_or_zero("chargeable_weight").alias("chargeable_weight"),
                     first_non_null("unit_price", order).alias("unit_price"),
                     first_non_null("customs_fee", order).alias("customs_fee"),
                     F.count_distinct("source_id").alias("n_sources"),
                     F.min("source_id").alias("first_source_id")))


def shipments_in_several_ledgers(tables: TableSet) -> DataFrame:
    """Shipments recorded in two or more chosen ledger files."""
    rows = normalise_ledger(tables).where(F.col("shipment_no").isNotNull())
    per_source = rows.groupBy("shipment_no", "source_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_source.groupBy("shipment_no")
                      .agg(F.count(F.lit(1)).alias("n_sources"),
                           F.array_sort(F.collect_list("source_id")).alias("source_ids"),
                           F.sum("n").alias("n_rows"))
                      .where(F.col("n_sources") >= 2))


def listed_elements(bills: DataFrame) -> DataFrame:
    """(waybill_no, element) of every bill shipment list split at ','."""
    return bills.select("waybill_no", F.explode(F.split("shipment_nos", ",")).alias("shipment_no"))


def _unbilled(master: DataFrame, bills: DataFrame) -> DataFrame:
    named = listed_elements(bills).select("shipment_no").distinct()
    return master.where(F.col("shipment_no").isNotNull()).join(named, "shipment_no", "left_anti")


def unbilled_shipments(master: DataFrame, bills: DataFrame) -> DataFrame:
    """Ledger shipments that no bill list names."""
    return _unbilled(master, bills).select("shipment_no", "customs_week", "ship_date", "warehouse_code", "n_pieces",
                                           "chargeable_weight")


def unbilled_shipment_value(master: DataFrame, bills: DataFrame) -> DataFrame:
    """Freight value of the unbilled shipments per warehouse and month, for accruals.

    Shipments without a price are counted but add nothing; missing warehouses
    and months are groups of their own.
    """
    return (_unbilled(master, bills)
            .groupBy("warehouse_code", F.trunc("ship_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_shipments"),
                 sum_or_zero(F.col("unit_price") * F.col("chargeable_weight")).alias("freight_value")))


def shipments_on_several_waybills(bills: DataFrame) -> DataFrame:
    """Non-empty list elements named by two or more waybills, with the waybill kept."""
    pairs = (listed_elements(bills.where(F.col("waybill_no").isNotNull()))
             .where(F.col("shipment_no") != "")
             .distinct())
    several = (pairs.groupBy("shipment_no")
                    .agg(F.count(F.lit(1)).alias("n_waybills"),
                         F.array_sort(F.collect_list("waybill_no")).alias("waybill_nos"))
                    .where(F.col("n_waybills") >= 2))
    kept = first_waybill_per_shipment(bills).select("shipment_no", F.col("waybill_no").alias("kept_waybill_no"))
    return several.join(kept, "shipment_no", "left")


def bills_without_customs_week(patched_bills: DataFrame) -> DataFrame:
    """Bill rows left without a customs week after linking."""
    return (patched_bills.where(F.col("customs_week").isNull())
                         .select("source_id", "waybill_no", "charge_type", "forwarder", "unit_price"))


def _conflicts(rows: DataFrame, group: str, value: str, kept: DataFrame, kept_col: str,
               values_out: str, kept_out: str) -> DataFrame:
    present = rows.where(F.col(value).isNotNull())
    per_group = (present.groupBy(group)
                        .agg(F.array_sort(F.collect_set(value)).alias(values_out),
                             F.count_distinct("shipment_no").alias("n_shipments"))
                        .where(F.size(values_out) >= 2))
    kept = kept.select(group, F.col(kept_col).alias(kept_out))
    return left_join_null_safe(per_group, kept, group).select(group, values_out, kept_out, "n_shipments")


def waybill_price_conflicts(patched_shipments: DataFrame, freight_own: DataFrame) -> DataFrame:
    """Waybills whose own shipments disagree on the unit price; the roll-up keeps the first."""
    return _conflicts(patched_shipments, "waybill_no", "unit_price", freight_own, "unit_price",
                      "prices", "kept_price")


def customs_week_fee_conflicts(patched_shipments: DataFrame, customs_own: DataFrame) -> DataFrame:
    """Customs weeks whose own shipments carry different fees; the roll-up keeps the first."""
    return _conflicts(patched_shipments, "customs_week", "customs_fee", customs_own, "amount",
                      "fees", "kept_fee")


# SQL statements of the same rules (DuckDB dialect), used to test the jobs.
# They read the raw tables and the SQL stages of ``plans.pipeline``.
def _sql_chosen(table: str, layouts: tuple[str, ...]) -> str:
    names = ", ".join(f"'{x}'" for x in layouts)
    return (f"from {table} l join bill_sources s on s.source_id = l.source_id "
            f"where s.chosen and s.layout in ({names})")


_SQL_BILL_DATES = {
    "wb_bill_lines": (WB_FAMILY, "l.ship_date", sql_strict_date("l.ship_date", "/"), "l.seq_no"),
    "ts_bill_lines": (("ts",), "l.ship_date", sql_strict_date("l.ship_date", "-"), "l.seq_no"),
    "ddd_bill_lines": (("ddd",), "l.checkin_date", sql_strict_date("l.checkin_date", "-"), "l.seq_no"),
    "jyd_bill_lines": (("jyd",), "l.checkin_date", JYD_DATE_SQL, "null"),
}

LATE_BILL_LINES_SQL = "\nunion all\n".join(
    f"""select layout, source_id, seq_no, waybill_no, ship_date, loaded_at,
       datediff('day', ship_date, loaded_at::date)::int as days_late
from (select s.layout, l.source_id, {seq}::int as seq_no, {sql_trim('l.waybill_no')} as waybill_no,
             {date} as ship_date, l.loaded_at {_sql_chosen(t, lay)}) x
where ship_date is not null and loaded_at > ship_date::timestamp + interval 30 day"""
    for t, (lay, _raw, date, seq) in _SQL_BILL_DATES.items())

LATE_LEDGER_ROWS_SQL = f"""
select source_id, seq_no, shipment_no, customs_week, ship_date, loaded_at,
       datediff('day', ship_date, loaded_at::date)::int as days_late
from (select l.source_id::bigint as source_id, l.seq_no::int as seq_no,
             {sql_trim('l.shipment_no')} as shipment_no,
             case when starts_with(l.customs_week, 'W') then 'Y' || s.bill_year::varchar || {sql_trim('l.customs_week')} end
               as customs_week,
             {sql_strict_date('l.pickup_date', '-/')} as ship_date, l.loaded_at
      {_sql_chosen('ledger_lines', ('ledger',))}) x
where ship_date is not null and loaded_at > ship_date::timestamp + interval 30 day
"""


def _sql_unparsed(table, layouts, seq, key, field, raw, parsed, layout_col=True) -> str:
    lay = "s.layout, " if layout_col else ""
    return (f"select {lay}l.source_id, {seq}::int as seq_no, {sql_trim('l.' + key)} as {key}, "
            f"'{field}' as field, {raw}::varchar as raw_value {_sql_chosen(table, layouts)} "
            f"and {raw} is not null and trim({raw}, ' ') <> '' and ({parsed}) is null")


_FORMULA_YIELDS = (r"case when regexp_matches(l.formula, '<\d\.?\d*\*(\d+\.?\d*)') "
                   r"or regexp_matches(l.formula, '<(\d+\.?\d*)>') then true end")

UNPARSED_BILL_VALUES_SQL = "\nunion all\n".join([
    _sql_unparsed("wb_bill_lines", WB_FAMILY, "l.seq_no", "waybill_no", "ship_date", "l.ship_date",
                  sql_strict_date("l.ship_date", "/")),
    _sql_unparsed("wb_bill_lines", WB_FAMILY, "l.seq_no", "waybill_no", "unit_price", "l.unit_price",
                  sql_plain_decimal("split_part(l.unit_price, '/', 1)")),
    _sql_unparsed("ts_bill_lines", ("ts",), "l.seq_no", "waybill_no", "ship_date", "l.ship_date",
                  sql_strict_date("l.ship_date", "-")),
    _sql_unparsed("ddd_bill_lines", ("ddd",), "l.seq_no", "waybill_no", "ship_date", "l.checkin_date",
                  sql_strict_date("l.checkin_date", "-")),
    _sql_unparsed("ddd_bill_lines", ("ddd",), "l.seq_no", "waybill_no", "formula", "l.formula", _FORMULA_YIELDS),
    _sql_unparsed("jyd_bill_lines", ("jyd",), "null", "waybill_no", "ship_date", "l.checkin_date", JYD_DATE_SQL),
])

UNPARSED_LEDGER_VALUES_SQL = "\nunion all\n".join([
    _sql_unparsed("ledger_lines", ("ledger",), "l.seq_no", "shipment_no", "customs_week", "l.customs_week",
                  f"case when starts_with(l.customs_week, 'W') then 'Y' || s.bill_year::varchar || l.customs_week end",
                  layout_col=False),
    _sql_unparsed("ledger_lines", ("ledger",), "l.seq_no", "shipment_no", "customs_fee", "l.customs_fee",
                  sql_plain_decimal("l.customs_fee"), layout_col=False),
    _sql_unparsed("ledger_lines", ("ledger",), "l.seq_no", "shipment_no", "pickup_date", "l.pickup_date",
                  sql_strict_date("l.pickup_date", "-/"), layout_col=False),
])

# Columns of each raw table other than the row number, as delivered.
_RAW_COLUMNS = {
    "wb_bill_lines": "source_id, ship_date, waybill_no, shipment_nos, warehouse_code, n_pieces, chargeable_weight, "
                     "unit_price, fee_type, amount, remark, loaded_at",
    "ts_bill_lines": "source_id, ship_date, shipment_nos, waybill_no, address_code, n_pieces, chargeable_weight, "
                     "unit_price, unit, amount, loaded_at",
    "ddd_bill_lines": "source_id, checkin_date, waybill_no, fba_nos, destination, n_pieces, chargeable_weight, "
                      "formula, loaded_at",
    "jyd_bill_lines": "source_id, checkin_date, waybill_no, fba_nos, destination, n_pieces, chargeable_weight, "
                      "freight, other_fee, loaded_at",
    "ledger_lines": "source_id, customs_week, shipment_no, warehouse_code, n_cartons, chargeable_weight, unit_price, "
                    "customs_fee, pickup_date, loaded_at",
}


def _sql_duplicates(table: str, layouts: tuple[str, ...], name: str, has_seq: bool, layout_col: bool = True) -> str:
    cols = ", ".join(f"l.{c.strip()}" for c in _RAW_COLUMNS[table].split(","))
    first = "min(l.seq_no)::int" if has_seq else "null::int"
    lay = "s.layout, " if layout_col else ""
    return (f"select {lay}l.source_id, l.{name}, count(*) as n_copies, {first} as first_seq_no "
            f"{_sql_chosen(table, layouts)} group by s.layout, {cols} having count(*) >= 2")


DUPLICATE_BILL_ROWS_SQL = "\nunion all\n".join([
    _sql_duplicates("wb_bill_lines", WB_FAMILY, "waybill_no", True),
    _sql_duplicates("ts_bill_lines", ("ts",), "waybill_no", True),
    _sql_duplicates("ddd_bill_lines", ("ddd",), "waybill_no", True),
    _sql_duplicates("jyd_bill_lines", ("jyd",), "waybill_no", False),
])

DUPLICATE_LEDGER_ROWS_SQL = _sql_duplicates("ledger_lines", ("ledger",), "shipment_no", True, layout_col=False)

UNIT_LABEL_AUDIT_SQL = f"""
select layout, unit,
       case when layout = 'ts' then case when contains(unit, '票') then 'customs' else 'freight' end
            else case when contains(unit, 'KG') or contains(unit, '立方') then 'freight' else 'customs' end
       end as charge_type,
       count(*) as n_rows
from (select s.layout,
             case when strpos(l.unit_price, '/') > 0 then substr(l.unit_price, strpos(l.unit_price, '/') + 1) end
               as unit
      {_sql_chosen('wb_bill_lines', WB_FAMILY)}
      union all
      select s.layout, l.unit {_sql_chosen('ts_bill_lines', ('ts',))}) u
group by layout, unit
"""

_LEDGER_ORDER = f"source_id, {sql_seq('seq_no')}"

SHIPMENT_MASTER_SQL = f"""
select shipment_no, {sql_first('customs_week', _LEDGER_ORDER)} as customs_week,
       {sql_first('ship_date', _LEDGER_ORDER)} as ship_date, {sql_first('warehouse_code', _LEDGER_ORDER)} as warehouse_code,
       coalesce(sum(n_pieces), 0.0) as n_pieces, coalesce(sum(chargeable_weight), 0.0) as chargeable_weight,
       {sql_first('unit_price', _LEDGER_ORDER)} as unit_price, {sql_first('customs_fee', _LEDGER_ORDER)} as customs_fee,
       count(distinct source_id) as n_sources, min(source_id) as first_source_id
from ledger_rows group by shipment_no
"""

SHIPMENTS_IN_SEVERAL_LEDGERS_SQL = """
select shipment_no, count(distinct source_id) as n_sources, list_sort(list_distinct(list(source_id))) as source_ids,
       count(*) as n_rows
from ledger_rows where shipment_no is not null
group by shipment_no having count(distinct source_id) >= 2
"""

UNBILLED_SHIPMENTS_SQL = """
select m.shipment_no, m.customs_week, m.ship_date, m.warehouse_code, m.n_pieces, m.chargeable_weight
from shipment_master m
where m.shipment_no is not null
  and m.shipment_no not in (select unnest(string_split(shipment_nos, ',')) from bills_validated
                            where shipment_nos is not null)
"""

UNBILLED_SHIPMENT_VALUE_SQL = """
select m.warehouse_code, date_trunc('month', m.ship_date)::date as month, count(*) as n_shipments,
       coalesce(sum(m.unit_price * m.chargeable_weight), 0.0) as freight_value
from shipment_master m
where m.shipment_no is not null
  and not exists (select 1 from (select unnest(string_split(shipment_nos, ',')) as named from bills_validated) b
                  where b.named = m.shipment_no)
group by all
"""

SHIPMENTS_ON_SEVERAL_WAYBILLS_SQL = f"""
select e.shipment_no, count(distinct e.waybill_no) as n_waybills,
       list_sort(list_distinct(list(e.waybill_no))) as waybill_nos, any_value(k.waybill_no) as kept_waybill_no
from (select waybill_no, unnest(string_split(shipment_nos, ',')) as shipment_no
      from bills_validated where waybill_no is not null and shipment_nos is not null) e
left join (select shipment_no, {sql_first('waybill_no', "source_id, " + sql_seq('first_seq_no'))} as waybill_no
           from (select source_id, first_seq_no, waybill_no, unnest(string_split(shipment_nos, ',')) as shipment_no
                 from bills_validated where shipment_nos is not null) x
           group by shipment_no) k on k.shipment_no = e.shipment_no
where e.shipment_no <> ''
group by e.shipment_no having count(distinct e.waybill_no) >= 2
"""

BILLS_WITHOUT_CUSTOMS_WEEK_SQL = """
select source_id, waybill_no, charge_type, forwarder, unit_price from patched_bills where customs_week is null
"""

WAYBILL_PRICE_CONFLICTS_SQL = """
select p.waybill_no, list_sort(list_distinct(list(p.unit_price))) as prices, any_value(f.unit_price) as kept_price,
       count(distinct p.shipment_no) as n_shipments
from patched_shipments p left join freight_own f on f.waybill_no is not distinct from p.waybill_no
where p.unit_price is not null
group by p.waybill_no having count(distinct p.unit_price) >= 2
"""

CUSTOMS_WEEK_FEE_CONFLICTS_SQL = """
select p.customs_week, list_sort(list_distinct(list(p.customs_fee))) as fees, any_value(c.amount) as kept_fee,
       count(distinct p.shipment_no) as n_shipments
from patched_shipments p left join customs_own c on c.customs_week is not distinct from p.customs_week
where p.customs_fee is not null
group by p.customs_week having count(distinct p.customs_fee) >= 2
"""
