"""Layout normalisers: raw bill and ledger rows to canonical rows.

Every carrier layout ends in the same canonical bill row (``BILL_ROW``): one
row per charge, with a parsed date, trimmed keys, a cleaned shipment list, a
numeric unit price and a charge type ('freight' or 'customs'). The ledger ends
in a canonical shipment row (``LEDGER_ROW``). Each normaliser is one
projection (plus a one-pass unpivot for layouts holding two charges in a row),
so Spark fuses it with the scan in a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.dates import month_day_date, strict_date
from ledgermatch.functions.numbers import plain_decimal
from ledgermatch.functions.sqltext import sql_plain_decimal, sql_shipment_list, sql_strict_date, sql_trim
from ledgermatch.functions.text import normalise_shipment_list, split_first, trim_spaces
from ledgermatch.sources.manifest import WB_FAMILY, attach_sources
from ledgermatch.sources.tables import TableSet

FREIGHT = "freight"
CUSTOMS = "customs"

BILL_ROW = [
    ("source_id", "bigint"), ("seq_no", "int"), ("ship_date", "date"), ("waybill_no", "string"),
    ("shipment_nos", "string"), ("warehouse_code", "string"), ("forwarder", "string"),
    ("n_pieces", "double"), ("chargeable_weight", "double"), ("unit_price", "double"),
    ("charge_type", "string"),
]

LEDGER_ROW = [
    ("source_id", "bigint"), ("seq_no", "int"), ("customs_week", "string"), ("shipment_no", "string"),
    ("warehouse_code", "string"), ("n_pieces", "double"), ("chargeable_weight", "double"),
    ("unit_price", "double"), ("customs_fee", "double"), ("ship_date", "date"),
]

# Units of the wb family that mark a freight charge (matched case-sensitively).
WB_FREIGHT_UNITS = ("KG", "立方")
# Unit of the ts layout that marks a customs charge.
TS_CUSTOMS_UNIT = "票"
# Formula layout: '<weight*unit price>' then zero or more '<customs fee>' terms.
# The weight part reads one digit, an optional point and more digits, so
# '12.5*' does not match and such a row has no freight charge.
DDD_FREIGHT_PATTERN = r"<\d\.?\d*\*(\d+\.?\d*)"
DDD_FEE_PATTERN = r"<(\d+\.?\d*)>"


def _canonical(carry: tuple[str, ...] = (), **cols: Column) -> list[Column]:
    return [cols[name].cast(dtype).alias(name) for name, dtype in BILL_ROW] + [F.col(c) for c in carry]


def _common(ship_date: Column, waybill: str, shipments: str, warehouse: str) -> dict[str, Column]:
    return dict(
        source_id=F.col("source_id"),
        ship_date=ship_date,
        waybill_no=trim_spaces(F.col(waybill)),
        shipment_nos=normalise_shipment_list(F.col(shipments)),
        warehouse_code=trim_spaces(F.col(warehouse)),
        forwarder=F.col("_src_forwarder"),
        n_pieces=F.col("n_pieces"),
        chargeable_weight=F.col("chargeable_weight"),
    )


def wb_charge_type(unit: Column) -> Column:
    """'freight' if the unit text contains KG or 立方 (case-sensitive), else 'customs'."""
    is_freight = None
    for u in WB_FREIGHT_UNITS:
        test = unit.contains(u)
        is_freight = test if is_freight is None else (is_freight | test)
    return F.when(is_freight, F.lit(FREIGHT)).otherwise(F.lit(CUSTOMS))


def ts_charge_type(unit: Column) -> Column:
    """'customs' if the unit contains 票, else 'freight' (also for a null unit)."""
    return F.when(unit.contains(TS_CUSTOMS_UNIT), F.lit(CUSTOMS)).otherwise(F.lit(FREIGHT))


def normalise_wb_family_rows(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """wb, grt and jm rows (with source attributes attached) to canonical bill rows.

    The price text ``'3.60/KG'`` is cut at its first '/': the part before is the
    unit price when it is a plain decimal number, the part after decides the
    charge type.
    """
    price_text, unit = split_first(F.col("unit_price"), "/")
    cols = _common(strict_date(F.col("ship_date"), "/"), "waybill_no", "shipment_nos", "warehouse_code")
    return lines.select(*_canonical(
        carry, seq_no=F.col("seq_no"), unit_price=plain_decimal(price_text),
        charge_type=wb_charge_type(unit), **cols))


def normalise_ts_rows(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """ts rows: dashed dates, the unit in its own column."""
    cols = _common(strict_date(F.col("ship_date"), "-"), "waybill_no", "shipment_nos", "address_code")
    return lines.select(*_canonical(
        carry, seq_no=F.col("seq_no"), unit_price=F.col("unit_price"),
        charge_type=ts_charge_type(F.col("unit")), **cols))


def _unpivot_charges(df: DataFrame, freight: Column, customs: Column) -> DataFrame:
    """One row per present charge, in one pass over the input.

    ``freight`` and ``customs`` are the unit prices of the two charges; a
    charge is present when its price is not null.
    """
    charges = F.array(
        F.struct(F.lit(FREIGHT).alias("charge_type"), freight.cast("double").alias("unit_price")),
        F.struct(F.lit(CUSTOMS).alias("charge_type"), customs.cast("double").alias("unit_price")),
    )
    kept = F.filter(charges, lambda ch: ch["unit_price"].isNotNull())
    return df.withColumn("_charge", F.explode(kept))


def normalise_ddd_rows(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """ddd rows: freight price and customs fees taken from the formula text.

    A freight row when the formula matches the freight pattern (price = its
    group), a customs row when at least one fee term matches (price = the sum
    of all fee terms).
    """
    formula = F.col("formula")
    freight = F.when(formula.rlike(DDD_FREIGHT_PATTERN),
                     F.regexp_extract(formula, DDD_FREIGHT_PATTERN, 1).try_cast("double"))
    fees = F.transform(F.regexp_extract_all(formula, F.lit(DDD_FEE_PATTERN), 1),
                       lambda x: x.try_cast("double"))
    customs = F.when(F.size(fees) > 0, F.aggregate(fees, F.lit(0.0), lambda acc, x: acc + x))
    cols = _common(strict_date(F.col("checkin_date"), "-"), "waybill_no", "fba_nos", "destination")
    exploded = _unpivot_charges(lines, freight, customs)
    return exploded.select(*_canonical(
        carry, seq_no=F.col("seq_no"), unit_price=F.col("_charge.unit_price"),
        charge_type=F.col("_charge.charge_type"), **cols))


def normalise_jyd_rows(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """jyd rows: year-less dates, freight and customs in two columns, no row number."""
    cols = _common(month_day_date(F.col("checkin_date"), F.col("bill_year")),
                   "waybill_no", "fba_nos", "destination")
    exploded = _unpivot_charges(lines, F.col("freight"), F.col("other_fee"))
    return exploded.select(*_canonical(
        carry, seq_no=F.lit(None), unit_price=F.col("_charge.unit_price"),
        charge_type=F.col("_charge.charge_type"), **cols))


def ledger_week(raw: Column, year: Column) -> Column:
    """'Y' + year + trimmed week, only when the raw text starts with 'W'.

    The test runs before trimming, so ' W14' and 'w14002' give null.
    """
    return F.when(raw.startswith("W"), F.concat(F.lit("Y"), year.cast("string"), trim_spaces(raw)))


def normalise_ledger_rows(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows (with source attributes attached) to canonical shipment rows."""
    cols = dict(
        source_id=F.col("source_id"),
        seq_no=F.col("seq_no"),
        customs_week=ledger_week(F.col("customs_week"), F.col("bill_year")),
        shipment_no=trim_spaces(F.col("shipment_no")),
        warehouse_code=F.col("warehouse_code"),
        n_pieces=F.col("n_cartons"),
        chargeable_weight=F.col("chargeable_weight"),
        unit_price=F.col("unit_price"),
        customs_fee=plain_decimal(F.col("customs_fee")),
        ship_date=strict_date(F.col("pickup_date"), "-/"),
    )
    return lines.select(*[cols[name].cast(dtype).alias(name) for name, dtype in LEDGER_ROW],
                        *[F.col(c) for c in carry])


# ---------------------------------------------------------------- table level

def normalise_wb_family(tables: TableSet, with_layout: bool = False) -> DataFrame:
    """Canonical bill rows of the chosen wb, grt and jm sources stored as tables."""
    carry = ("layout",) if with_layout else ()
    return normalise_wb_family_rows(attach_sources(tables.table("wb_bill_lines"), tables, WB_FAMILY), carry)


def normalise_ts(tables: TableSet, with_layout: bool = False) -> DataFrame:
    """Canonical bill rows of the chosen ts sources."""
    carry = ("layout",) if with_layout else ()
    return normalise_ts_rows(attach_sources(tables.table("ts_bill_lines"), tables, ["ts"]), carry)


def normalise_ddd(tables: TableSet, with_layout: bool = False) -> DataFrame:
    """Canonical bill rows of the chosen ddd sources, one per charge."""
    carry = ("layout",) if with_layout else ()
    return normalise_ddd_rows(attach_sources(tables.table("ddd_bill_lines"), tables, ["ddd"]), carry)


def normalise_jyd(tables: TableSet, with_layout: bool = False) -> DataFrame:
    """Canonical bill rows of the chosen jyd sources, one per present charge."""
    carry = ("layout",) if with_layout else ()
    return normalise_jyd_rows(attach_sources(tables.table("jyd_bill_lines"), tables, ["jyd"]), carry)


def normalise_ledger(tables: TableSet, carry: tuple[str, ...] = ()) -> DataFrame:
    """Canonical shipment rows of the chosen ledger sources (``carry``: raw columns kept)."""
    return normalise_ledger_rows(attach_sources(tables.ledger_lines, tables, ["ledger"]), carry)


# SQL statements of the same rules (DuckDB dialect), used to test the jobs.
# Each reads the raw table joined with its chosen sources and keeps ``layout``.
def _sql_bill_select(date_sql: str, waybill: str, shipments: str, warehouse: str, seq: str,
                     price: str, charge: str, loaded: str = "l.loaded_at") -> str:
    return f"""
select l.source_id::bigint as source_id, {seq}::int as seq_no, {date_sql} as ship_date,
       {sql_trim('l.' + waybill)} as waybill_no, {sql_shipment_list('l.' + shipments)} as shipment_nos,
       {sql_trim('l.' + warehouse)} as warehouse_code, s.forwarder as forwarder,
       l.n_pieces::double as n_pieces, l.chargeable_weight::double as chargeable_weight,
       ({price})::double as unit_price, {charge} as charge_type, s.layout as layout,
       {loaded}::timestamp as loaded_at"""


_WB_PRICE = "split_part(l.unit_price, '/', 1)"
_WB_UNIT = "case when strpos(l.unit_price, '/') > 0 then substr(l.unit_price, strpos(l.unit_price, '/') + 1) end"



def wb_family_rows_sql(table: str, loaded: str = "l.loaded_at") -> str:
    """Canonical bill rows (with layout and loading time) of a table of raw wb-family rows."""
    return _sql_bill_select(
        sql_strict_date("l.ship_date", "/"), "waybill_no", "shipment_nos", "warehouse_code", "l.seq_no",
        sql_plain_decimal(_WB_PRICE),
        f"case when contains({_WB_UNIT}, 'KG') or contains({_WB_UNIT}, '立方') then 'freight' else 'customs' end",
        loaded,
    ) + f"""
from {table} l join bill_sources s on s.source_id = l.source_id
where s.chosen and s.layout in ('wb', 'grt', 'jm')"""


WB_FAMILY_ROWS_SQL = wb_family_rows_sql("wb_bill_lines")

TS_ROWS_SQL = _sql_bill_select(
    sql_strict_date("l.ship_date", "-"), "waybill_no", "shipment_nos", "address_code", "l.seq_no",
    "l.unit_price", "case when contains(l.unit, '票') then 'customs' else 'freight' end",
) + """
from ts_bill_lines l join bill_sources s on s.source_id = l.source_id
where s.chosen and s.layout = 'ts'"""

_DDD_FREIGHT = r"'<\d\.?\d*\*(\d+\.?\d*)'"
_DDD_FEES = r"list_transform(regexp_extract_all(l.formula, '<(\d+\.?\d*)>', 1), lambda x: try_cast(x as double))"
_DDD_FROM = """
from ddd_bill_lines l join bill_sources s on s.source_id = l.source_id
where s.chosen and s.layout = 'ddd'"""

DDD_ROWS_SQL = (
    _sql_bill_select(sql_strict_date("l.checkin_date", "-"), "waybill_no", "fba_nos", "destination", "l.seq_no",
                     f"try_cast(regexp_extract(l.formula, {_DDD_FREIGHT}, 1) as double)", "'freight'")
    + _DDD_FROM + f" and regexp_matches(l.formula, {_DDD_FREIGHT})\nunion all"
    + _sql_bill_select(sql_strict_date("l.checkin_date", "-"), "waybill_no", "fba_nos", "destination", "l.seq_no",
                       f"list_sum({_DDD_FEES})", "'customs'")
    + _DDD_FROM + f" and len({_DDD_FEES}) > 0"
)

JYD_DATE_SQL = ("case when regexp_matches(l.checkin_date, '^[0-9]{1,2}月[0-9]{1,2}') and s.bill_year is not null "
             "then try_strptime(s.bill_year::varchar || '-' || regexp_extract(l.checkin_date, '^([0-9]{1,2})月', 1) "
             "|| '-' || regexp_extract(l.checkin_date, '^[0-9]{1,2}月([0-9]{1,2})', 1), '%Y-%m-%d')::date end")
_JYD_FROM = """
from jyd_bill_lines l join bill_sources s on s.source_id = l.source_id
where s.chosen and s.layout = 'jyd'"""

JYD_ROWS_SQL = (
    _sql_bill_select(JYD_DATE_SQL, "waybill_no", "fba_nos", "destination", "null", "l.freight", "'freight'")
    + _JYD_FROM + " and l.freight is not null\nunion all"
    + _sql_bill_select(JYD_DATE_SQL, "waybill_no", "fba_nos", "destination", "null", "l.other_fee", "'customs'")
    + _JYD_FROM + " and l.other_fee is not null"
)

LEDGER_ROWS_SQL = f"""
select l.source_id::bigint as source_id, l.seq_no::int as seq_no,
       case when starts_with(l.customs_week, 'W') then 'Y' || s.bill_year::varchar || {sql_trim('l.customs_week')} end
         as customs_week,
       {sql_trim('l.shipment_no')} as shipment_no, l.warehouse_code, l.n_cartons::double as n_pieces,
       l.chargeable_weight::double as chargeable_weight, l.unit_price::double as unit_price,
       {sql_plain_decimal('l.customs_fee')} as customs_fee, {sql_strict_date('l.pickup_date', '-/')} as ship_date,
       l.loaded_at
from ledger_lines l join bill_sources s on s.source_id = l.source_id
where s.chosen and s.layout = 'ledger'
"""
