"""Table specs and the generic validator.

A ``TableSpec`` declares, in order, each column's type and role: part of the
key, summed over the group, or the first non-null value in row order. The
validator casts leniently (``try_cast``), groups by the key and reduces every
other column by its role in one aggregation with partial (map-side)
aggregation, so repeated keys are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.errors import SchemaMismatchError
from ledgermatch.functions.aggregates import first_non_null, sum_or_zero
from ledgermatch.functions.sqltext import sql_first, sql_seq
from ledgermatch.operators.normalise import CUSTOMS, FREIGHT

KEY = "key"
SUM = "sum"
FIRST = "first"

# Stand-in for a missing row number so that rows without one sort last.
LAST_SEQ = 2_147_483_647


def seq_key(c: Column | str) -> Column:
    """Row-order key of a row number: a missing number sorts after all others."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("int"), F.lit(LAST_SEQ))


@dataclass(frozen=True)
class Field:
    name: str
    dtype: str
    role: str


@dataclass(frozen=True)
class TableSpec:
    """Ordered columns with their type and role."""

    name: str
    fields: tuple[Field, ...]
    domains: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def keys(self) -> list[str]:
        return [f.name for f in self.fields if f.role == KEY]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def spec(name: str, *fields: tuple[str, str, str], domains=()) -> TableSpec:
    return TableSpec(name, tuple(Field(*f) for f in fields), tuple(domains))


# Carrier bill rows: one per source, waybill and charge type; unit prices of
# repeated rows add up, the rest is the first non-null value.
BILL = spec(
    "bill",
    ("source_id", "bigint", KEY), ("waybill_no", "string", KEY), ("charge_type", "string", KEY),
    ("shipment_nos", "string", FIRST), ("ship_date", "date", FIRST), ("warehouse_code", "string", FIRST),
    ("n_pieces", "double", FIRST), ("forwarder", "string", FIRST), ("chargeable_weight", "double", FIRST),
    ("unit_price", "double", SUM),
    domains=[("charge_type", (FREIGHT, CUSTOMS))],
)

# Own ledger rows: one per source and shipment; pieces and weight add up.
SHIPMENT = spec(
    "shipment",
    ("source_id", "bigint", KEY), ("shipment_no", "string", KEY),
    ("customs_week", "string", FIRST), ("ship_date", "date", FIRST), ("warehouse_code", "string", FIRST),
    ("n_pieces", "double", SUM), ("chargeable_weight", "double", SUM),
    ("unit_price", "double", FIRST), ("customs_fee", "double", FIRST),
)

# Freight roll-up, one row per waybill.
FREIGHT_SPEC = spec(
    "freight",
    ("waybill_no", "string", KEY), ("shipment_nos", "string", FIRST), ("ship_date", "date", FIRST),
    ("warehouse_code", "string", FIRST), ("forwarder", "string", FIRST), ("n_pieces", "double", FIRST),
    ("unit_price", "double", FIRST), ("chargeable_weight", "double", FIRST),
)

# Customs roll-up, one row per customs week.
CUSTOMS_SPEC = spec(
    "customs",
    ("customs_week", "string", KEY), ("waybill_nos", "string", FIRST), ("forwarder", "string", FIRST),
    ("amount", "double", FIRST),
)


def check_columns(df: DataFrame, table_spec: TableSpec) -> None:
    missing = [n for n in table_spec.names if n not in df.columns]
    if missing:
        raise SchemaMismatchError(f"{table_spec.name}: missing columns {missing}")


def validate(df: DataFrame, table_spec: TableSpec, order: Sequence[Column | str],
             extra: Sequence[Column] = (), dealt_by: Sequence[str] = ()) -> DataFrame:
    """Cast, then reduce ``df`` to one row per key of ``table_spec``.

    ``order`` is the row order that decides "first"; ``extra`` holds further
    aggregates appended after the spec's columns. Values outside a declared
    domain become null. Null keys form their own group. Name some of the keys in
    ``dealt_by`` where later steps join or group by them: rows are shuffled by these
    alone, and those steps find them in place.
    """
    check_columns(df, table_spec)
    domains = dict(table_spec.domains)
    casted = []
    for f in table_spec.fields:
        c = F.col(f.name).try_cast(f.dtype) if f.dtype != "string" else F.col(f.name).cast("string")
        if f.name in domains:
            c = F.when(c.isin(*domains[f.name]), c)
        casted.append(c.alias(f.name))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    extra_inputs = [c for c in df.columns if c not in table_spec.names]
    prepared = df.select(*casted, *[o.alias(n) for o, n in zip(order_cols, order_names)],
                         *[F.col(c) for c in extra_inputs])
    aggs = []
    for f in table_spec.fields:
        if f.role == SUM:
            aggs.append(sum_or_zero(f.name).alias(f.name))
        elif f.role == FIRST:
            aggs.append(first_non_null(f.name, order_names).alias(f.name))
    # most keys have one row, so rows are dealt out as they are: aggregates made before would be wider, not fewer
    grouped = prepared.repartition(*(dealt_by or table_spec.keys)).groupBy(*table_spec.keys).agg(*aggs, *extra)
    return grouped.select(*table_spec.names, *[c for c in grouped.columns if c not in table_spec.names])


def validate_bills(bill_rows: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Validated carrier bill rows, each source on its own.

    One row per (source_id, waybill_no, charge_type) in row-number order, with
    ``first_seq_no`` the smallest row number of the group.
    """
    return validate(bill_rows, BILL, [seq_key("seq_no")],
                    extra=[F.min("seq_no").cast("int").alias("first_seq_no")], dealt_by=dealt_by)


def validate_shipments(ledger_rows: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Validated own-ledger rows, each source on its own: one row per shipment."""
    return validate(ledger_rows, SHIPMENT, [seq_key("seq_no")],
                    extra=[F.min("seq_no").cast("int").alias("first_seq_no")], dealt_by=dealt_by)


# SQL statements of the same rules (DuckDB dialect), used to test the jobs.
def _sql_firsts(names: list[str], order: str) -> str:
    return ",\n       ".join(f"{sql_first(n, order)} as {n}" for n in names)


VALIDATED_BILLS_SQL = f"""
select source_id, waybill_no, charge_type,
       {_sql_firsts(["shipment_nos", "ship_date", "warehouse_code", "n_pieces", "forwarder", "chargeable_weight"],
                    sql_seq("seq_no"))},
       coalesce(sum(unit_price), 0.0) as unit_price, min(seq_no)::int as first_seq_no
from bill_rows group by source_id, waybill_no, charge_type
"""

VALIDATED_SHIPMENTS_SQL = f"""
select source_id, shipment_no,
       {_sql_firsts(["customs_week", "ship_date", "warehouse_code"], sql_seq("seq_no"))},
       coalesce(sum(n_pieces), 0.0) as n_pieces, coalesce(sum(chargeable_weight), 0.0) as chargeable_weight,
       {_sql_firsts(["unit_price", "customs_fee"], sql_seq("seq_no"))},
       min(seq_no)::int as first_seq_no
from ledger_rows group by source_id, shipment_no
"""
