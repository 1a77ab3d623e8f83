"""Named jobs over a folder of input tables.

Every function here takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns a DataFrame; the ones whose purpose
is to write (exports, stage metrics, the whole run) write under the session's
shared work folder and return what they wrote.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.sqltext import with_ctes
from ledgermatch.operators import analytics as an
from ledgermatch.operators import audits as au
from ledgermatch.operators import changes as ch
from ledgermatch.operators import graph as gr
from ledgermatch.operators import linking as lk
from ledgermatch.operators import normalise as nz
from ledgermatch.operators import outliers as ol
from ledgermatch.operators import payments as pay
from ledgermatch.operators.reconcile import CARRIER, FREIGHT_AUDIT_RULES, OWN, Comparison, comparison_sql
from ledgermatch.operators.validate import validate_bills, validate_shipments
from ledgermatch.plans.pipeline import (
    PIPELINE_CTES,
    RUN_COLUMNS,
    STAGES,
    ReconciliationPlan,
    canonical_bill_rows,
    canonical_ledger_rows,
    pipeline_sql,
    table_bill_rows,
)
from ledgermatch.session import sub_dir
from ledgermatch.sinks.export import counts_frame, export_long_results, finish_run, new_run, read_csv
from ledgermatch.sinks.export import export_differences as write_differences
from ledgermatch.sinks.export import export_wide_results as write_wide
from ledgermatch.sources import cells as cl
from ledgermatch.sources import readiness as rd
from ledgermatch.sources.header_gaps import header_label_gaps as label_gaps
from ledgermatch.sources.manifest import CARRIER_LAYOUTS, OWN_LAYOUTS, require_sides, workbook_layouts
from ledgermatch.sources.manifest import source_manifest as manifest_rows
from ledgermatch.sources.readiness import source_readiness as readiness_rows
from ledgermatch.sources.sheets import report_unread, sheet_bill_rows, sheet_ledger_rows, with_workbook_files
from ledgermatch.sources.tables import BILL_LINE_TABLES, TableSet
from ledgermatch.sources.workbook import workbook_sheets


def prepare(spark: SparkSession) -> None:
    """Session settings the jobs rely on: UTC dates, ANSI casts, bounded plan text."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.maxPlanStringLength", str(1_000_000))


# Table sets and plans kept per (application, folder): the jobs of one session
# over one input folder share the workbook control tables and the persisted
# stages of the plan. Input folders are taken as unchanging while a session
# reads them; ``forget`` drops what was kept for a folder.
_TABLES: dict[tuple[str, str], TableSet] = {}
_PLANS: dict[tuple[str, str], ReconciliationPlan] = {}


def _key(spark: SparkSession, folder: str) -> tuple[str, str]:
    return spark.sparkContext.applicationId, folder


def tables_of(spark: SparkSession, folder: str) -> TableSet:
    """The (shared) table set of ``folder`` for this session."""
    prepare(spark)
    key = _key(spark, folder)
    if key not in _TABLES:
        _TABLES[key] = TableSet(spark, folder)
    return _TABLES[key]


def plan_of(spark: SparkSession, folder: str, check_sides: bool = True, **kw) -> ReconciliationPlan:
    """The reconciliation plan of ``folder``, shared within the session.

    With further options (e.g. one that counts its stages) the plan has
    persisted stages of its own, to be released after its results are written.
    """
    tables = tables_of(spark, folder)
    if check_sides:
        require_sides(tables)
    if kw:
        return ReconciliationPlan(tables, check_sides=False, **kw)
    key = _key(spark, folder)
    if key not in _PLANS:
        _PLANS[key] = ReconciliationPlan(tables, check_sides=False)
    return _PLANS[key]


def forget(spark: SparkSession, folder: str) -> None:
    """Drop the table set and plan kept for ``folder`` and free its persisted stages."""
    key = _key(spark, folder)
    plan = _PLANS.pop(key, None)
    if plan is not None:
        plan.release()
    _TABLES.pop(key, None)


# -- manifest and workbooks --------------------------------------------------

def source_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_rows(tables_of(spark, folder))


def source_readiness(spark: SparkSession, folder: str) -> DataFrame:
    return readiness_rows(tables_of(spark, folder))


def list_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return cl.list_sheets(tables_of(spark, folder).sheet_cells)


def convert_cells(spark: SparkSession, folder: str) -> DataFrame:
    return cl.convert_cells(tables_of(spark, folder).sheet_cells)


def locate_header_row(spark: SparkSession, folder: str) -> DataFrame:
    return cl.locate_header_row(tables_of(spark, folder))


def header_column_map(spark: SparkSession, folder: str) -> DataFrame:
    return cl.header_column_map(tables_of(spark, folder))


def bound_region(spark: SparkSession, folder: str) -> DataFrame:
    return cl.bound_region(tables_of(spark, folder))


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    return cl.infer_column_types(tables_of(spark, folder))


def cells_to_bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cl.cells_to_bill_lines(tables_of(spark, folder))


# -- normalising and validating ----------------------------------------------

def normalise_wb_family(spark: SparkSession, folder: str) -> DataFrame:
    return nz.normalise_wb_family(tables_of(spark, folder))


def normalise_ts(spark: SparkSession, folder: str) -> DataFrame:
    return nz.normalise_ts(tables_of(spark, folder))


def normalise_ddd(spark: SparkSession, folder: str) -> DataFrame:
    return nz.normalise_ddd(tables_of(spark, folder))


def normalise_jyd(spark: SparkSession, folder: str) -> DataFrame:
    return nz.normalise_jyd(tables_of(spark, folder))


def normalise_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return nz.normalise_ledger(tables_of(spark, folder))


def canonical_bill_rows_of(spark: SparkSession, folder: str) -> DataFrame:
    return canonical_bill_rows(tables_of(spark, folder))


def validate_bill(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder, check_sides=False).bills_validated


def validate_shipment(spark: SparkSession, folder: str) -> DataFrame:
    return validate_shipments(nz.normalise_ledger(tables_of(spark, folder)))


# -- linking and roll-ups ----------------------------------------------------

def build_relation(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).relation


def patch_bills(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).patched_bills


def patch_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """The rows are read once here, so they are not kept like those that the roll-ups share."""
    plan = plan_of(spark, folder)
    return lk.patch_shipments(plan.shipments_validated, plan.relation)


def freight_bill_side(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).freight_carrier


def freight_own_side(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).freight_own


def customs_bill_side(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).customs_carrier


def customs_own_side(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).customs_own


# -- comparisons and reports -------------------------------------------------

def freight_reconcile_wide(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).freight_wide


def freight_reconcile_long(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).freight_long()


def customs_reconcile_wide(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).customs_wide


def customs_reconcile_long(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).customs_long()


def reconcile_generic_wide(spark: SparkSession, folder: str) -> DataFrame:
    comparison: Comparison = plan_of(spark, folder).audit_comparison
    return comparison.wide()


def reconcile_generic_long(spark: SparkSession, folder: str) -> DataFrame:
    comparison: Comparison = plan_of(spark, folder).audit_comparison
    return comparison.long()


def difference_report(spark: SparkSession, folder: str) -> DataFrame:
    return plan_of(spark, folder).difference_report()


# -- payments and costs --------------------------------------------------------

def bill_payment_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per bill source, the amounts that can be paid and those in dispute."""
    plan = plan_of(spark, folder)
    return pay.bill_payment_split(plan.patched_bills, plan.freight_wide, plan.customs_wide, plan.tables.bill_sources)


def shipment_landed_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Each shipment's share of what carriers bill for its waybill."""
    plan = plan_of(spark, folder)
    return pay.shipment_landed_cost(au.shipment_master(plan.tables), plan.relation, plan.bills_validated)


def consignment_group_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier and own freight per group of waybills connected through shared shipments."""
    plan = plan_of(spark, folder)
    return pay.consignment_group_reconcile(gr.waybill_groups(plan.bills_validated), plan.freight_carrier,
                                           au.shipment_master(plan.tables), plan.bills_validated)


# -- whole run and outputs ---------------------------------------------------

def output_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Where a job writes its outputs when the caller names no place: one folder per job and input."""
    return sub_dir(spark, "ledgermatch-outputs", job, hashlib.sha1(folder.encode()).hexdigest()[:16])


def _run_order(df: DataFrame) -> DataFrame:
    """Freight rows first, each report by its key (nulls first) and source."""
    return df.orderBy(F.when(F.col("report") == "freight", 0).otherwise(1),
                      F.col("waybill_no").asc_nulls_first(), F.col("customs_week").asc_nulls_first(),
                      F.col("source").asc())


def ready_plan(spark: SparkSession, folder: str, **options) -> ReconciliationPlan:
    """The plan for a whole run; fails when a side has no chosen source or a source is not ready."""
    plan = plan_of(spark, folder, **options)
    rd.require_ready(readiness_rows(plan.tables))
    return plan


def _write_run(plan: ReconciliationPlan, place: str) -> DataFrame:
    """Write the long results of both reports as one table and return it, read back and ordered."""
    spark, run = plan.tables.spark, new_run(place)
    path = os.path.join(run, "results")
    plan.combined_long().write.parquet(path, partitionBy="report")
    finish_run(run, spark.createDataFrame([("results",)], "output string"))
    schema = ", ".join(f"{n} {t}" for n, t in RUN_COLUMNS)
    return _run_order(spark.read.schema(schema).parquet(path).select(*[n for n, _ in RUN_COLUMNS]))


def run_reconciliation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole job: writes the freight and customs long results and returns them.

    Fails before reading data when a side has no chosen source, and before
    the comparison when a chosen source is not ready (see ``source_readiness``).
    Each run writes a new folder below ``output``; see ``sinks.export``.
    """
    return _write_run(ready_plan(spark, folder), output or output_dir(spark, "run_reconciliation", folder))


def workbook_folder_run(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole job with every workbook source, late deliveries included, read from its file.

    Bills and ledgers of all layouts count; sources kept as tables take part
    too. Checks and outputs are those of ``run_reconciliation``.
    """
    tables = with_workbook_files(tables_of(spark, folder))
    require_sides(tables)
    rd.require_ready(readiness_rows(tables))
    bills = reduce(DataFrame.unionByName, [*table_bill_rows(tables), sheet_bill_rows(tables)])
    plan = ReconciliationPlan(tables, check_sides=False, bill_rows=bills)
    result = _write_run(plan, output or output_dir(spark, "workbook_folder_run", folder))
    plan.release()
    return result


def export_reconciliation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the long results as delimited outputs 'freight' and 'customs' and returns them."""
    plan = ready_plan(spark, folder)
    run = new_run(output or output_dir(spark, "export_reconciliation", folder))
    results = {"freight": plan.freight_long(), "customs": plan.customs_long()}
    paths = export_long_results(results["freight"], results["customs"], run)
    finish_run(run, spark.createDataFrame([(name,) for name in paths], "output string"))
    parts = []
    for report, path in paths.items():
        back = read_csv(spark, path, results[report].schema).withColumn("report", F.lit(report))
        parts.append(back.select(*[(F.col(n) if n in back.columns else F.lit(None)).cast(t).alias(n)
                                   for n, t in RUN_COLUMNS]))
    return _run_order(parts[0].unionByName(parts[1]))


def export_wide_results(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes both wide results as delimited text; one row per output with its row count."""
    plan = ready_plan(spark, folder)
    run = new_run(output or output_dir(spark, "export_wide_results", folder))
    counts = write_wide(plan.freight_wide, plan.customs_wide, run)
    return finish_run(run, counts_frame(spark, counts, ("output", "n_rows")))


def export_differences(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Writes the difference report when some waybill differs; returns the status."""
    plan = ready_plan(spark, folder)
    run = new_run(output or output_dir(spark, "export_differences", folder))
    status = write_differences(plan.difference_report(), run)
    return finish_run(run, counts_frame(spark, [status], ("status", "n_rows")))


def stage_metrics(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Runs the whole job and returns the rows each stage produced, counted while it ran."""
    plan = ready_plan(spark, folder, observe=True)
    _write_run(plan, output or output_dir(spark, "stage_metrics", folder))
    counts = plan.stage_counts()
    plan.release()
    return counts_frame(spark, [(s, counts[s]) for s in STAGES], ("stage", "n_rows"))


# -- workbook files ------------------------------------------------------------

def workbook_sheet_names(spark: SparkSession, folder: str) -> DataFrame:
    """The sheets of every workbook file in book order, without decoding cells."""
    return workbook_sheets(tables_of(spark, folder).table("workbook_files"))


def workbook_bill_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical bill rows of every carrier layout read from workbook files; logs sources without rows."""
    tables = with_workbook_files(tables_of(spark, folder))
    report_unread(readiness_rows(tables), CARRIER_LAYOUTS)
    return sheet_bill_rows(tables)


def workbook_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical shipment rows of the own ledgers read from workbook files; logs sources without rows."""
    tables = with_workbook_files(tables_of(spark, folder))
    report_unread(readiness_rows(tables), OWN_LAYOUTS)
    return sheet_ledger_rows(tables)


def header_label_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Labels missing from the closest row of each workbook sheet without header row."""
    return label_gaps(with_workbook_files(tables_of(spark, folder)))


# -- changes between two states ------------------------------------------------

CLOSE = "2026-07-01 00:00:00"


def month_close_changes(spark: SparkSession, folder: str, close: str = CLOSE) -> DataFrame:
    """Waybills whose freight comparison changed through rows that arrived at or after ``close`` (UTC)."""
    after = plan_of(spark, folder)
    cut = F.lit(close).cast("timestamp_ntz")
    tables = after.tables
    for name in sorted(set(BILL_LINE_TABLES.values())):
        tables = tables.with_table(name, tables.table(name).where(F.col("loaded_at") < cut))
    late_workbooks = tables.bill_sources.where((F.col("file_format") == "xlsx") & (F.col("registered_at") >= cut))
    bills = canonical_bill_rows(tables).join(late_workbooks.select("source_id"), "source_id", "left_anti")
    ledger = canonical_ledger_rows(tables).join(late_workbooks.select("source_id"), "source_id", "left_anti")
    before = ReconciliationPlan(tables, check_sides=False, bill_rows=bills, ledger_rows=ledger, released_with=after)
    return ch.comparison_changes(before.freight_wide, after.freight_wide)


def left_out_bill_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Charges of carrier bills left out of the run, compared with the chosen bills."""
    plan = plan_of(spark, folder, check_sides=False)
    left_out = plan.tables.bill_sources.where(~F.col("chosen") & (F.col("side") == "carrier"))
    tables = plan.tables.with_table("bill_sources", left_out.withColumn("chosen", F.lit(True)))
    others = tuple(workbook_layouts(tables) & set(CARRIER_LAYOUTS))
    old = table_bill_rows(tables) + ([sheet_bill_rows(tables, others)] if others else [])
    return ch.left_out_bill_changes(validate_bills(reduce(DataFrame.unionByName, old)), plan.bills_validated)


# -- audits --------------------------------------------------------------------

def late_bill_lines(spark: SparkSession, folder: str) -> DataFrame:
    return au.late_bill_lines(tables_of(spark, folder))


def late_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    return au.late_ledger_rows(tables_of(spark, folder))


def unparsed_bill_values(spark: SparkSession, folder: str) -> DataFrame:
    return au.unparsed_bill_values(tables_of(spark, folder))


def unparsed_ledger_values(spark: SparkSession, folder: str) -> DataFrame:
    return au.unparsed_ledger_values(tables_of(spark, folder))


def duplicate_bill_rows(spark: SparkSession, folder: str) -> DataFrame:
    return au.duplicate_bill_rows(tables_of(spark, folder))


def duplicate_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    return au.duplicate_ledger_rows(tables_of(spark, folder))


def unit_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    return au.unit_label_audit(tables_of(spark, folder))


def shipment_master(spark: SparkSession, folder: str) -> DataFrame:
    return au.shipment_master(tables_of(spark, folder))


def shipments_in_several_ledgers(spark: SparkSession, folder: str) -> DataFrame:
    return au.shipments_in_several_ledgers(tables_of(spark, folder))


def unbilled_shipments(spark: SparkSession, folder: str) -> DataFrame:
    plan = plan_of(spark, folder, check_sides=False)
    return au.unbilled_shipments(au.shipment_master(plan.tables), plan.bills_validated)


def unbilled_shipment_value(spark: SparkSession, folder: str) -> DataFrame:
    plan = plan_of(spark, folder, check_sides=False)
    return au.unbilled_shipment_value(au.shipment_master(plan.tables), plan.bills_validated)


def shipments_on_several_waybills(spark: SparkSession, folder: str) -> DataFrame:
    return au.shipments_on_several_waybills(plan_of(spark, folder, check_sides=False).bills_validated)


def bills_without_customs_week(spark: SparkSession, folder: str) -> DataFrame:
    return au.bills_without_customs_week(plan_of(spark, folder).patched_bills)


def waybill_price_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    plan = plan_of(spark, folder)
    return au.waybill_price_conflicts(plan.patched_shipments, plan.freight_own)


def customs_week_fee_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    plan = plan_of(spark, folder)
    return au.customs_week_fee_conflicts(plan.patched_shipments, plan.customs_own_weeks)


# -- reports over the comparison ---------------------------------------------

def diff_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    return an.diff_column_counts(plan_of(spark, folder).freight_annotated)


def forwarder_recon_summary(spark: SparkSession, folder: str) -> DataFrame:
    return an.forwarder_recon_summary(plan_of(spark, folder).freight_annotated)


def monthly_freight_spend(spark: SparkSession, folder: str) -> DataFrame:
    plan = plan_of(spark, folder)
    return an.monthly_freight_spend(plan.freight_carrier, plan.freight_own)


def warehouse_rate_card(spark: SparkSession, folder: str) -> DataFrame:
    return an.warehouse_rate_card(plan_of(spark, folder).freight_carrier)


def top_freight_overcharges(spark: SparkSession, folder: str) -> DataFrame:
    return an.top_freight_overcharges(plan_of(spark, folder).freight_annotated)


def approx_distinct_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_distinct_shipments(canonical_bill_rows(tables_of(spark, folder)))


def approx_heavy_customs_weeks(spark: SparkSession, folder: str) -> DataFrame:
    return an.heavy_customs_weeks(nz.normalise_ledger(tables_of(spark, folder)))


def approx_weight_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_weight_quantiles(au.shipment_master(tables_of(spark, folder)))



# -- groups and models ---------------------------------------------------------

def waybill_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Waybills connected through shared shipments, with their group's size."""
    return gr.waybill_groups(plan_of(spark, folder, check_sides=False).bills_validated)


def freight_price_outlier_model(spark: SparkSession, folder: str) -> DataFrame:
    """Billed freight prices scored against their lane and month's expected price.

    Learned from the bills delivered as tables (the four bill tables) and the
    own ledger.
    """
    tables = tables_of(spark, folder)
    require_sides(tables)
    table_bills = reduce(DataFrame.unionByName, [
        nz.normalise_wb_family(tables), nz.normalise_ts(tables), nz.normalise_ddd(tables), nz.normalise_jyd(tables)])
    plan = ReconciliationPlan(tables, check_sides=False, bill_rows=table_bills)
    # prices as billed, row by row: validated rows hold sums over repeated ones
    freight = table_bills.where(F.col("charge_type") == "freight")
    return ol.price_outliers(freight, plan.patched_shipments)


# SQL statements of the jobs above (DuckDB dialect, input tables registered as
# views under their names), written independently and used to test them.
SOURCE_MANIFEST_SQL = pipeline_sql("select * from manifest")
SOURCE_READINESS_SQL = pipeline_sql(rd.SOURCE_READINESS_SQL)
LIST_SHEETS_SQL = cl.LIST_SHEETS_SQL
CONVERT_CELLS_SQL = cl.CONVERT_CELLS_SQL
LOCATE_HEADER_ROW_SQL = pipeline_sql("select * from header_rows")
HEADER_COLUMN_MAP_SQL = pipeline_sql("select * from column_map")
BOUND_REGION_SQL = pipeline_sql("select * from region")
INFER_COLUMN_TYPES_SQL = pipeline_sql(cl.INFER_COLUMN_TYPES_SQL_FINAL)
CELLS_TO_BILL_LINES_SQL = pipeline_sql("select * from workbook_raw_rows")
NORMALISE_WB_FAMILY_SQL = pipeline_sql("select * exclude (layout, loaded_at) from wb_rows")
NORMALISE_TS_SQL = pipeline_sql("select * exclude (layout, loaded_at) from ts_rows")
NORMALISE_DDD_SQL = pipeline_sql("select * exclude (layout, loaded_at) from ddd_rows")
NORMALISE_JYD_SQL = pipeline_sql("select * exclude (layout, loaded_at) from jyd_rows")
NORMALISE_LEDGER_SQL = pipeline_sql("select * exclude (loaded_at) from ledger_rows")
CANONICAL_BILL_ROWS_SQL = pipeline_sql("select * exclude (loaded_at) from bill_rows")
VALIDATE_BILL_SQL = pipeline_sql("select * from bills_validated")
VALIDATE_SHIPMENT_SQL = pipeline_sql("select * from shipments_validated")
BUILD_RELATION_SQL = pipeline_sql("select * from relation")
PATCH_BILLS_SQL = pipeline_sql("select * from patched_bills")
PATCH_SHIPMENTS_SQL = pipeline_sql("select * from patched_shipments")
FREIGHT_BILL_SIDE_SQL = pipeline_sql("select * from freight_carrier")
FREIGHT_OWN_SIDE_SQL = pipeline_sql("select * from freight_own")
CUSTOMS_BILL_SIDE_SQL = pipeline_sql("select * from customs_carrier")
CUSTOMS_OWN_SIDE_SQL = pipeline_sql("select * from customs_own")
FREIGHT_RECONCILE_WIDE_SQL = pipeline_sql("select * from freight_carrier_wide")
FREIGHT_RECONCILE_LONG_SQL = pipeline_sql("select * from freight_long order by waybill_no nulls first, source")
CUSTOMS_RECONCILE_WIDE_SQL = pipeline_sql("select * from customs_carrier_wide")
CUSTOMS_RECONCILE_LONG_SQL = pipeline_sql("select * from customs_long order by customs_week nulls first, source")
_AUDIT_WIDE, _AUDIT_LONG = comparison_sql("freight_carrier", "freight_own", FREIGHT_AUDIT_RULES, (CARRIER, OWN))
RECONCILE_GENERIC_WIDE_SQL = with_ctes(PIPELINE_CTES + [("audit_wide", _AUDIT_WIDE)], "select * from audit_wide")
RECONCILE_GENERIC_LONG_SQL = with_ctes(
    PIPELINE_CTES + [("audit_wide", _AUDIT_WIDE),
                     ("audit_long", _AUDIT_LONG.replace("freight_carrier_wide", "audit_wide"))],
    "select * from audit_long order by waybill_no nulls first, source")
DIFFERENCE_REPORT_SQL = pipeline_sql("select * from difference_report")
LATE_BILL_LINES_SQL = au.LATE_BILL_LINES_SQL
LATE_LEDGER_ROWS_SQL = au.LATE_LEDGER_ROWS_SQL
UNPARSED_BILL_VALUES_SQL = au.UNPARSED_BILL_VALUES_SQL
UNPARSED_LEDGER_VALUES_SQL = au.UNPARSED_LEDGER_VALUES_SQL
DUPLICATE_BILL_ROWS_SQL = au.DUPLICATE_BILL_ROWS_SQL
DUPLICATE_LEDGER_ROWS_SQL = au.DUPLICATE_LEDGER_ROWS_SQL
UNIT_LABEL_AUDIT_SQL = au.UNIT_LABEL_AUDIT_SQL
SHIPMENT_MASTER_SQL = pipeline_sql(au.SHIPMENT_MASTER_SQL)
SHIPMENTS_IN_SEVERAL_LEDGERS_SQL = pipeline_sql(au.SHIPMENTS_IN_SEVERAL_LEDGERS_SQL)
UNBILLED_SHIPMENTS_SQL = with_ctes(PIPELINE_CTES + [("shipment_master", au.SHIPMENT_MASTER_SQL)],
                                   au.UNBILLED_SHIPMENTS_SQL)
UNBILLED_SHIPMENT_VALUE_SQL = with_ctes(PIPELINE_CTES + [("shipment_master", au.SHIPMENT_MASTER_SQL)],
                                        au.UNBILLED_SHIPMENT_VALUE_SQL)
BILL_PAYMENT_SPLIT_SQL = pipeline_sql(f"select * from ({pay.BILL_PAYMENT_SPLIT_SQL})")
SHIPMENT_LANDED_COST_SQL = with_ctes(PIPELINE_CTES + [("shipment_master", au.SHIPMENT_MASTER_SQL)],
                                     f"select * from ({pay.SHIPMENT_LANDED_COST_SQL})")


def _stage_over(stage: str, shadows: list[tuple[str, str]]) -> str:
    """A stage of the plan over input tables replaced by the given statements."""
    return with_ctes(shadows + PIPELINE_CTES, f"select * from {stage}")


_BEFORE_CLOSE = [(t, f"select * from main.{t} where loaded_at < timestamp '{CLOSE}'")
                 for t in sorted(set(BILL_LINE_TABLES.values()))] + [
    ("bill_sources", "select * from main.bill_sources "
                     f"where file_format <> 'xlsx' or registered_at < timestamp '{CLOSE}'")]
MONTH_CLOSE_CHANGES_SQL = with_ctes(
    [("before_close", _stage_over("freight_carrier_wide", _BEFORE_CLOSE)),
     ("after_close", pipeline_sql("select * from freight_carrier_wide"))], ch.COMPARISON_CHANGES_SQL)
LEFT_OUT_BILL_CHANGES_SQL = with_ctes(
    [("old_bills", _stage_over("bills_validated", [
        ("bill_sources", "select * replace (true as chosen) from main.bill_sources "
                         "where not chosen and side = 'carrier'")])),
     ("new_bills", pipeline_sql("select * from bills_validated"))], ch.LEFT_OUT_BILL_CHANGES_SQL)
SHIPMENTS_ON_SEVERAL_WAYBILLS_SQL = pipeline_sql(au.SHIPMENTS_ON_SEVERAL_WAYBILLS_SQL)
BILLS_WITHOUT_CUSTOMS_WEEK_SQL = pipeline_sql(au.BILLS_WITHOUT_CUSTOMS_WEEK_SQL)
WAYBILL_PRICE_CONFLICTS_SQL = pipeline_sql(au.WAYBILL_PRICE_CONFLICTS_SQL)
CUSTOMS_WEEK_FEE_CONFLICTS_SQL = pipeline_sql(au.CUSTOMS_WEEK_FEE_CONFLICTS_SQL)
DIFF_COLUMN_COUNTS_SQL = pipeline_sql(an.DIFF_COLUMN_COUNTS_SQL)
FORWARDER_RECON_SUMMARY_SQL = pipeline_sql(an.FORWARDER_RECON_SUMMARY_SQL)
MONTHLY_FREIGHT_SPEND_SQL = pipeline_sql(an.MONTHLY_FREIGHT_SPEND_SQL)
WAREHOUSE_RATE_CARD_SQL = pipeline_sql(an.WAREHOUSE_RATE_CARD_SQL)
TOP_FREIGHT_OVERCHARGES_SQL = pipeline_sql(an.TOP_FREIGHT_OVERCHARGES_SQL)
_RUN_ROWS = """
select 'freight' as report, waybill_no, null::varchar as customs_week, source, shipment_nos,
       null::varchar as waybill_nos, ship_date, warehouse_code, forwarder, n_pieces, unit_price, chargeable_weight,
       null::double as amount, summary
from freight_long
union all
select 'customs' as report, null::varchar, customs_week, source, null::varchar, waybill_nos, null::date,
       null::varchar, forwarder, null::double, null::double, null::double, amount, summary
from customs_long
"""
RUN_RECONCILIATION_SQL = with_ctes(
    PIPELINE_CTES + [("run_rows", _RUN_ROWS)],
    "select * from run_rows order by case when report = 'freight' then 0 else 1 end, "
    "waybill_no nulls first, customs_week nulls first, source")
EXPORT_RECONCILIATION_SQL = RUN_RECONCILIATION_SQL
EXPORT_WIDE_RESULTS_SQL = pipeline_sql(
    "select 'freight_wide' as output, count(*) as n_rows from freight_carrier_wide "
    "union all select 'customs_wide', count(*) from customs_carrier_wide")
EXPORT_DIFFERENCES_SQL = pipeline_sql(
    "select case when count(*) > 0 then 'written' else 'no differing rows' end as status, count(*) as n_rows "
    "from difference_report")
STAGE_METRICS_SQL = pipeline_sql("\nunion all\n".join(
    f"select '{stage}' as stage, count(*) as n_rows from {table}" for stage, table in [
        ("bill_rows", "bill_rows"), ("ledger_rows", "ledger_rows"), ("bills_validated", "bills_validated"),
        ("shipments_validated", "shipments_validated"), ("relation", "relation"),
        ("freight_carrier", "freight_carrier"), ("freight_own", "freight_own"),
        ("customs_carrier", "customs_carrier"), ("customs_own", "customs_own"),
        ("freight_compared", "freight_carrier_wide"), ("customs_compared", "customs_carrier_wide")]))

# Results the streaming jobs reach once every row has arrived.
BILL_STREAM_FREIGHT_TOTALS_SQL = pipeline_sql("""
select forwarder, date_trunc('month', ship_date)::date as month, count(*) as n_rows,
       coalesce(sum(unit_price * chargeable_weight), 0.0) as estimated_freight
from (select * from wb_rows union all select * from ts_rows union all select * from ddd_rows
      union all select * from jyd_rows) b
where charge_type = 'freight'
group by forwarder, date_trunc('month', ship_date)
""")
ON_TIME_BILL_COUNTS_SQL = pipeline_sql("""
select forwarder, ship_date, count(*) as n_rows
from (select * from wb_rows union all select * from ts_rows union all select * from ddd_rows
      union all select * from jyd_rows) b
where ship_date is not null and loaded_at <= ship_date::timestamp + interval 30 day
group by forwarder, ship_date
""")
LEDGER_STREAM_VALIDATE_SQL = VALIDATE_SHIPMENT_SQL
SHIPMENT_MASTER_UPSERT_SQL = pipeline_sql("""
select shipment_no,
       arg_max(source_id, (loaded_at, source_id, seq_no)) as source_id,
       arg_max(seq_no, (loaded_at, source_id, seq_no)) as seq_no,
       arg_max(customs_week, (loaded_at, source_id, seq_no)) as customs_week,
       arg_max(warehouse_code, (loaded_at, source_id, seq_no)) as warehouse_code,
       arg_max(n_pieces, (loaded_at, source_id, seq_no)) as n_pieces,
       arg_max(chargeable_weight, (loaded_at, source_id, seq_no)) as chargeable_weight,
       arg_max(unit_price, (loaded_at, source_id, seq_no)) as unit_price,
       arg_max(customs_fee, (loaded_at, source_id, seq_no)) as customs_fee,
       arg_max(ship_date, (loaded_at, source_id, seq_no)) as ship_date,
       max(loaded_at) as loaded_at
from ledger_rows where shipment_no is not null group by shipment_no
""")
INCREMENTAL_FREIGHT_RECONCILE_SQL = FREIGHT_RECONCILE_WIDE_SQL
