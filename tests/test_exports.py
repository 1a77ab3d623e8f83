"""Outputs written by the export jobs read back as the results they came from."""

from __future__ import annotations

import os
from conftest import data_folder
from ledgermatch.errors import MissingSourceError
from ledgermatch.plans import jobs
from ledgermatch.sources.tables import TableSet


def test_rerun_replaces_outputs(spark):
    folder = data_folder("sf0.001")
    first = jobs.run_reconciliation(spark, folder).count()
    second = jobs.run_reconciliation(spark, folder).count()
    assert first == second


def test_run_needs_both_sides(spark):
    folder = data_folder("sf0.001")
    base = TableSet(spark, folder)
    only_bills = base.with_table("bill_sources", base.bill_sources.where("layout != 'ledger'"))
    try:
        jobs.ReconciliationPlan(only_bills)
    except MissingSourceError:
        pass
    else:
        raise AssertionError("a run without a chosen ledger source must fail")
