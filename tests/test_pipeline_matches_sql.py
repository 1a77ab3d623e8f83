"""Every stage of the reconciliation equals its independently written SQL statement."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from conftest import data_folder
from ledgermatch.plans import jobs

# (job, statement, whether the result order is part of the result)
CASES = [
    ("source_manifest", "SOURCE_MANIFEST_SQL", False),
    ("source_readiness", "SOURCE_READINESS_SQL", False),
    ("list_sheets", "LIST_SHEETS_SQL", False),
    ("convert_cells", "CONVERT_CELLS_SQL", False),
    ("locate_header_row", "LOCATE_HEADER_ROW_SQL", False),
    ("header_column_map", "HEADER_COLUMN_MAP_SQL", False),
    ("bound_region", "BOUND_REGION_SQL", False),
    ("infer_column_types", "INFER_COLUMN_TYPES_SQL", False),
    ("cells_to_bill_lines", "CELLS_TO_BILL_LINES_SQL", False),
    ("normalise_wb_family", "NORMALISE_WB_FAMILY_SQL", False),
    ("normalise_ts", "NORMALISE_TS_SQL", False),
    ("normalise_ddd", "NORMALISE_DDD_SQL", False),
    ("normalise_jyd", "NORMALISE_JYD_SQL", False),
    ("normalise_ledger", "NORMALISE_LEDGER_SQL", False),
    ("canonical_bill_rows_of", "CANONICAL_BILL_ROWS_SQL", False),
    ("validate_bill", "VALIDATE_BILL_SQL", False),
    ("validate_shipment", "VALIDATE_SHIPMENT_SQL", False),
    ("build_relation", "BUILD_RELATION_SQL", False),
    ("patch_bills", "PATCH_BILLS_SQL", False),
    ("patch_shipments", "PATCH_SHIPMENTS_SQL", False),
    ("freight_bill_side", "FREIGHT_BILL_SIDE_SQL", False),
    ("freight_own_side", "FREIGHT_OWN_SIDE_SQL", False),
    ("customs_bill_side", "CUSTOMS_BILL_SIDE_SQL", False),
    ("customs_own_side", "CUSTOMS_OWN_SIDE_SQL", False),
    ("freight_reconcile_wide", "FREIGHT_RECONCILE_WIDE_SQL", False),
    ("freight_reconcile_long", "FREIGHT_RECONCILE_LONG_SQL", True),
    ("customs_reconcile_wide", "CUSTOMS_RECONCILE_WIDE_SQL", False),
    ("customs_reconcile_long", "CUSTOMS_RECONCILE_LONG_SQL", True),
    ("reconcile_generic_wide", "RECONCILE_GENERIC_WIDE_SQL", False),
    ("reconcile_generic_long", "RECONCILE_GENERIC_LONG_SQL", True),
    ("difference_report", "DIFFERENCE_REPORT_SQL", False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, folder, con, job, statement, ordered):
    df = getattr(jobs, job)(spark, folder)
    assert_same_rows(df, con, getattr(jobs, statement), ordered=ordered)


REPORT_CASES = [
    ("late_bill_lines", "LATE_BILL_LINES_SQL", False),
    ("late_ledger_rows", "LATE_LEDGER_ROWS_SQL", False),
    ("unparsed_bill_values", "UNPARSED_BILL_VALUES_SQL", False),
    ("unparsed_ledger_values", "UNPARSED_LEDGER_VALUES_SQL", False),
    ("duplicate_bill_rows", "DUPLICATE_BILL_ROWS_SQL", False),
    ("duplicate_ledger_rows", "DUPLICATE_LEDGER_ROWS_SQL", False),
    ("unit_label_audit", "UNIT_LABEL_AUDIT_SQL", False),
    ("shipment_master", "SHIPMENT_MASTER_SQL", False),
    ("shipments_in_several_ledgers", "SHIPMENTS_IN_SEVERAL_LEDGERS_SQL", False),
    ("unbilled_shipments", "UNBILLED_SHIPMENTS_SQL", False),
    ("unbilled_shipment_value", "UNBILLED_SHIPMENT_VALUE_SQL", False),
    ("month_close_changes", "MONTH_CLOSE_CHANGES_SQL", False),
    ("left_out_bill_changes", "LEFT_OUT_BILL_CHANGES_SQL", False),
    ("shipments_on_several_waybills", "SHIPMENTS_ON_SEVERAL_WAYBILLS_SQL", False),
    ("bills_without_customs_week", "BILLS_WITHOUT_CUSTOMS_WEEK_SQL", False),
    ("waybill_price_conflicts", "WAYBILL_PRICE_CONFLICTS_SQL", False),
    ("customs_week_fee_conflicts", "CUSTOMS_WEEK_FEE_CONFLICTS_SQL", False),
    ("diff_column_counts", "DIFF_COLUMN_COUNTS_SQL", False),
    ("forwarder_recon_summary", "FORWARDER_RECON_SUMMARY_SQL", False),
    ("monthly_freight_spend", "MONTHLY_FREIGHT_SPEND_SQL", False),
    ("warehouse_rate_card", "WAREHOUSE_RATE_CARD_SQL", False),
    ("top_freight_overcharges", "TOP_FREIGHT_OVERCHARGES_SQL", True),
    ("bill_payment_split", "BILL_PAYMENT_SPLIT_SQL", False),
    ("shipment_landed_cost", "SHIPMENT_LANDED_COST_SQL", False),
    ("run_reconciliation", "RUN_RECONCILIATION_SQL", True),
    ("export_reconciliation", "EXPORT_RECONCILIATION_SQL", True),
    ("export_wide_results", "EXPORT_WIDE_RESULTS_SQL", False),
    ("export_differences", "EXPORT_DIFFERENCES_SQL", False),
    ("stage_metrics", "STAGE_METRICS_SQL", False),
]


@pytest.mark.parametrize("job,statement,ordered", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_equals_sql(spark, folder, con, job, statement, ordered):
    df = getattr(jobs, job)(spark, folder)
    assert_same_rows(df, con, getattr(jobs, statement), ordered=ordered)
