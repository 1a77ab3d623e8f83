"""The whole reconciliation as one lazy DataFrame plan.

``ReconciliationPlan`` builds every stage from a ``TableSet`` on first use:

    manifest ─► normalise (every layout, tables and workbooks) ─► validate per source
      ─► relation (shipment → first waybill, ledger week) ─► patch both sides
      ─► freight roll-ups (per waybill) and customs roll-ups (per week)
      ─► comparisons (wide and long) ─► difference report

Nothing runs until a result is written or collected. Stages read by several
branches (validated bills and shipments, the relation, patched shipments, the
roll-ups and the comparisons) are persisted (memory, spilling to disk): each
branch prunes other columns, so without it every branch would re-scan and
re-shuffle the inputs. They are kept dealt out by the key that later steps use:
validated bills and patched shipments by waybill, validated shipments by shipment.
Lost cached blocks are recomputed from lineage.
``release()`` frees them once the results are written. With ``observe=True``
every stage counts its rows while the job runs (``stage_counts()`` after an
action); a persisted stage is computed once, so it is counted once.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgermatch.errors import MissingSourceError
from ledgermatch.functions.sqltext import with_ctes
from ledgermatch.operators.linking import (
    PATCHED_BILLS_SQL,
    PATCHED_SHIPMENTS_SQL,
    RELATION_SQL,
    build_relation,
    patch_bills,
    patch_shipments,
)
from ledgermatch.operators.normalise import (
    DDD_ROWS_SQL,
    JYD_ROWS_SQL,
    LEDGER_ROWS_SQL,
    TS_ROWS_SQL,
    WB_FAMILY_ROWS_SQL,
    normalise_ddd,
    normalise_jyd,
    normalise_ledger,
    normalise_ts,
    normalise_wb_family,
    normalise_wb_family_rows,
    wb_family_rows_sql,
)
from ledgermatch.operators.reconcile import (
    CARRIER,
    CUSTOMS_RULES,
    FREIGHT_AUDIT_RULES,
    FREIGHT_RULES,
    OWN,
    Comparison,
    comparison_sql,
)
from ledgermatch.operators.report import DIFFERENCE_REPORT_SQL, difference_report
from ledgermatch.operators.rollup import (
    CUSTOMS_CARRIER_SQL,
    CUSTOMS_OWN_SQL,
    FREIGHT_CARRIER_SQL,
    FREIGHT_OWN_SQL,
    customs_bill_waybills,
    customs_own_waybills,
    customs_weeks,
    freight_bill_side,
    freight_own_side,
    listed_waybills,
    waybill_texts,
    with_waybill_texts,
)
from ledgermatch.operators.validate import (
    VALIDATED_BILLS_SQL,
    VALIDATED_SHIPMENTS_SQL,
    validate_bills,
    validate_shipments,
)
from ledgermatch.sources.cells import CELLS_CTES, cells_to_bill_lines
from ledgermatch.sources.manifest import (
    CARRIER_LAYOUTS,
    LAYOUT_FIELDS_SQL,
    OWN_LAYOUTS,
    SOURCE_MANIFEST_SQL,
    WB_FAMILY,
    attach_sources,
    chosen_layouts,
    require_sides,
    workbook_layouts,
)
from ledgermatch.sources.sheets import sheet_bill_rows, sheet_ledger_rows
from ledgermatch.sources.tables import TableSet

# Columns of the combined long result (freight rows, then customs rows).
RUN_COLUMNS = [
    ("report", "string"), ("waybill_no", "string"), ("customs_week", "string"), ("source", "string"),
    ("shipment_nos", "string"), ("waybill_nos", "string"), ("ship_date", "date"),
    ("warehouse_code", "string"), ("forwarder", "string"), ("n_pieces", "double"),
    ("unit_price", "double"), ("chargeable_weight", "double"), ("amount", "double"), ("summary", "string"),
]

STAGES = ["bill_rows", "ledger_rows", "bills_validated", "shipments_validated", "relation",
          "freight_carrier", "freight_own", "customs_carrier", "customs_own", "freight_compared",
          "customs_compared"]


def workbook_bill_rows(tables: TableSet, with_layout: bool = False) -> DataFrame:
    """Canonical bill rows of the chosen wb-family workbook sources."""
    raw = attach_sources(cells_to_bill_lines(tables), tables, WB_FAMILY)
    return normalise_wb_family_rows(raw, ("layout",) if with_layout else ())


def table_bill_rows(tables: TableSet) -> list[DataFrame]:
    """Canonical bill rows, with their layout, of the chosen carrier sources kept in the line tables."""
    return [normalise(tables, True) for normalise in (normalise_wb_family, normalise_ts, normalise_ddd, normalise_jyd)]


def canonical_bill_rows(tables: TableSet) -> DataFrame:
    """Every chosen carrier source, from tables and workbooks, as canonical bill rows.

    Fails (reading only the manifest) when no chosen carrier source exists.
    """
    if not chosen_layouts(tables) & set(CARRIER_LAYOUTS):
        raise MissingSourceError("no chosen carrier bill source")
    parts = [*table_bill_rows(tables), workbook_bill_rows(tables, True)]
    others = workbook_layouts(tables) & set(CARRIER_LAYOUTS) - set(WB_FAMILY)
    if others:
        parts.append(sheet_bill_rows(tables, tuple(others)))
    return reduce(DataFrame.unionByName, parts)


def canonical_ledger_rows(tables: TableSet) -> DataFrame:
    """Every chosen own ledger, from tables and workbooks, as canonical shipment rows."""
    rows = normalise_ledger(tables)
    return rows.unionByName(sheet_ledger_rows(tables)) if workbook_layouts(tables) & set(OWN_LAYOUTS) else rows


class ReconciliationPlan:
    """All stages of one reconciliation, built lazily from a table set."""

    def __init__(self, tables: TableSet, names: tuple[str, str] = (CARRIER, OWN), observe: bool = False,
                 check_sides: bool = True, persist_shared: bool = True,
                 bill_rows: DataFrame | None = None, ledger_rows: DataFrame | None = None,
                 released_with: ReconciliationPlan | None = None):
        """The persisted stages of a plan ``released_with`` another are freed when either is released."""
        self.tables = tables
        self.names = names
        self.observe = observe
        self.persist_shared = persist_shared
        self._given_bill_rows = bill_rows
        self._given_ledger_rows = ledger_rows
        self._observations: dict[str, Observation] = {}
        self._kept: list[DataFrame] = released_with._kept if released_with else []
        if check_sides:
            require_sides(tables)

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        if not self.observe:
            return df
        obs = Observation(name)
        self._observations[name] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("n_rows"))

    def _shared(self, name: str, df: DataFrame) -> DataFrame:
        """A stage read by several branches: observed if asked, then persisted."""
        if not self.persist_shared:
            return self._stage(name, df)
        kept = self._stage(name, df).persist(StorageLevel.MEMORY_AND_DISK)
        self._kept.append(kept)
        return kept

    def release(self) -> None:
        """Free the persisted stages (call after the results are written)."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def stage_counts(self) -> dict[str, int]:
        """Rows counted per stage by the actions run so far (``observe=True``)."""
        return {name: int(obs.get["n_rows"]) for name, obs in self._observations.items()}

    # -- inputs ------------------------------------------------------------

    @cached_property
    def bill_rows(self) -> DataFrame:
        rows = self._given_bill_rows if self._given_bill_rows is not None else canonical_bill_rows(self.tables)
        return self._stage("bill_rows", rows)

    @cached_property
    def ledger_rows(self) -> DataFrame:
        rows = self._given_ledger_rows if self._given_ledger_rows is not None else canonical_ledger_rows(self.tables)
        return self._stage("ledger_rows", rows)

    @cached_property
    def bills_validated(self) -> DataFrame:
        return self._shared("bills_validated", validate_bills(self.bill_rows, dealt_by=["waybill_no"]))

    @cached_property
    def shipments_validated(self) -> DataFrame:
        return self._shared("shipments_validated", validate_shipments(self.ledger_rows, dealt_by=["shipment_no"]))

    # -- linking -----------------------------------------------------------

    @cached_property
    def relation(self) -> DataFrame:
        return self._shared("relation", build_relation(self.bills_validated, self.shipments_validated))

    @cached_property
    def patched_bills(self) -> DataFrame:
        return patch_bills(self.bills_validated, self.relation)

    @cached_property
    def patched_shipments(self) -> DataFrame:
        rows = patch_shipments(self.shipments_validated, self.relation)
        return self._shared("patched_shipments", rows.repartition("waybill_no"))

    # -- roll-ups ----------------------------------------------------------

    @cached_property
    def freight_carrier(self) -> DataFrame:
        return self._shared("freight_carrier", freight_bill_side(self.bills_validated))

    @cached_property
    def freight_own(self) -> DataFrame:
        return self._shared("freight_own", freight_own_side(self.patched_shipments))

    @cached_property
    def customs_carrier_waybills(self) -> DataFrame:
        return self._shared("customs_carrier_waybills", customs_bill_waybills(self.patched_bills))

    @cached_property
    def customs_own_waybills(self) -> DataFrame:
        return self._shared("customs_own_waybills", customs_own_waybills(self.patched_shipments))

    @cached_property
    def customs_carrier_weeks(self) -> DataFrame:
        return self._shared("customs_carrier", customs_weeks(self.customs_carrier_waybills, list_null_week=False))

    @cached_property
    def customs_own_weeks(self) -> DataFrame:
        return self._shared("customs_own", customs_weeks(self.customs_own_waybills, list_null_week=True))

    @cached_property
    def customs_carrier(self) -> DataFrame:
        return with_waybill_texts(self.customs_carrier_waybills, self.customs_carrier_weeks)

    @cached_property
    def customs_own(self) -> DataFrame:
        return with_waybill_texts(self.customs_own_waybills, self.customs_own_weeks)

    def _customs_sides(self) -> list[tuple[str, DataFrame, DataFrame]]:
        """(name, pairs, weeks) of both sides."""
        return [(self.names[0], self.customs_carrier_waybills, self.customs_carrier_weeks),
                (self.names[1], self.customs_own_waybills, self.customs_own_weeks)]

    # -- comparisons -------------------------------------------------------

    @cached_property
    def freight_comparison(self) -> Comparison:
        return Comparison(self.freight_carrier, self.freight_own, FREIGHT_RULES, self.names)

    @cached_property
    def customs_comparison(self) -> Comparison:
        """Compares the weeks without the texts of their waybills, which only written results need."""
        rules = [(column, rule) for column, rule in CUSTOMS_RULES if column != "waybill_nos"]
        sides = [weeks.drop("list_chars") for _, _, weeks in self._customs_sides()]
        return Comparison(*sides, rules, self.names)

    @cached_property
    def freight_annotated(self) -> DataFrame:
        c = self.freight_comparison
        return self._shared("freight_compared", c.annotate(c.joined()))

    @cached_property
    def customs_annotated(self) -> DataFrame:
        c = self.customs_comparison
        return self._shared("customs_compared", c.annotate(c.joined()))

    @cached_property
    def freight_wide(self) -> DataFrame:
        return self.freight_comparison.wide(self.freight_annotated)

    @cached_property
    def customs_wide(self) -> DataFrame:
        return self.customs_comparison.wide(self.customs_annotated)

    def freight_long(self, sort: bool = True) -> DataFrame:
        return self.freight_comparison.long(self.freight_annotated, sort)

    def customs_long(self, sort: bool = True) -> DataFrame:
        texts = reduce(DataFrame.unionByName, [
            waybill_texts(pairs, weeks).select(F.col("customs_week").alias("_week"), "waybill_nos",
                                               F.lit(name).alias("_source"))
            for name, pairs, weeks in self._customs_sides()])
        rows = self.customs_comparison.long(self.customs_annotated, sort=False)
        rows = (rows.join(texts, rows["customs_week"].eqNullSafe(texts["_week"]) & (rows["source"] == texts["_source"]),
                          "left").select(*[column for column, _ in CUSTOMS_RULES], "source", "summary"))
        return rows.orderBy(F.col("customs_week").asc_nulls_first(), "source") if sort else rows

    def customs_waybills(self) -> DataFrame:
        """(waybill_no, source, amount, summary): each customs long row once for every waybill of its week."""
        pairs = reduce(DataFrame.unionByName, [
            listed_waybills(pairs, weeks).select("waybill_no", F.col("customs_week").alias("_week"),
                                                 F.lit(name).alias("_source"))
            for name, pairs, weeks in self._customs_sides()])
        rows = self.customs_comparison.long(self.customs_annotated, sort=False)
        return (pairs.join(rows, rows["customs_week"].eqNullSafe(pairs["_week"]) & (rows["source"] == pairs["_source"]))
                     .select("waybill_no", "source", "amount", "summary"))

    @cached_property
    def audit_comparison(self) -> Comparison:
        """The generic comparison of the freight sides with per-column rules."""
        return Comparison(self.freight_carrier, self.freight_own, FREIGHT_AUDIT_RULES, self.names)

    # -- reports -----------------------------------------------------------

    def difference_report(self) -> DataFrame:
        return difference_report(self.freight_long(sort=False), self.customs_waybills())

    def combined_long(self) -> DataFrame:
        """Freight long rows (report 'freight') and customs long rows (report 'customs'), in no order."""
        def shaped(df: DataFrame, report: str) -> DataFrame:
            cols = [F.lit(report).alias("report") if n == "report" else
                    (F.col(n) if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in RUN_COLUMNS]
            return df.select(*cols)

        return shaped(self.freight_long(sort=False), "freight").unionByName(
            shaped(self.customs_long(sort=False), "customs"))


# The whole plan as SQL statements (DuckDB dialect), each stage a named
# statement over the input tables registered under their names. Used to test
# the DataFrame plan stage by stage.
FREIGHT_WIDE_SQL, FREIGHT_LONG_SQL = comparison_sql("freight_carrier", "freight_own", FREIGHT_RULES, (CARRIER, OWN))
CUSTOMS_WIDE_SQL, CUSTOMS_LONG_SQL = comparison_sql("customs_carrier", "customs_own", CUSTOMS_RULES, (CARRIER, OWN))

PIPELINE_CTES = [
    ("layout_fields", LAYOUT_FIELDS_SQL),
    ("manifest", SOURCE_MANIFEST_SQL),
    *CELLS_CTES,
    ("wb_rows", WB_FAMILY_ROWS_SQL),
    ("workbook_rows", wb_family_rows_sql("workbook_raw_rows", loaded="null")),
    ("ts_rows", TS_ROWS_SQL),
    ("ddd_rows", DDD_ROWS_SQL),
    ("jyd_rows", JYD_ROWS_SQL),
    ("bill_rows", "select * from wb_rows union all select * from workbook_rows union all select * from ts_rows "
                  "union all select * from ddd_rows union all select * from jyd_rows"),
    ("ledger_rows", LEDGER_ROWS_SQL),
    ("bills_validated", VALIDATED_BILLS_SQL),
    ("shipments_validated", VALIDATED_SHIPMENTS_SQL),
    ("relation", RELATION_SQL),
    ("patched_bills", PATCHED_BILLS_SQL),
    ("patched_shipments", PATCHED_SHIPMENTS_SQL),
    ("freight_carrier", FREIGHT_CARRIER_SQL),
    ("freight_own", FREIGHT_OWN_SQL),
    ("customs_carrier", CUSTOMS_CARRIER_SQL),
    ("customs_own", CUSTOMS_OWN_SQL),
    ("freight_carrier_wide", FREIGHT_WIDE_SQL),
    ("freight_long", FREIGHT_LONG_SQL),
    ("customs_carrier_wide", CUSTOMS_WIDE_SQL),
    ("customs_long", CUSTOMS_LONG_SQL),
    ("difference_report", DIFFERENCE_REPORT_SQL),
]


def pipeline_sql(final: str) -> str:
    """A statement over the SQL stages of the plan (e.g. ``select * from relation``)."""
    return with_ctes(PIPELINE_CTES, final)
