"""Spark-native reconciliation of carrier freight bills against an own shipment ledger.

The package reads carrier bills in several layouts (tables or decoded workbooks)
and the company's shipment ledger, normalises both to declared table specs,
links waybills to shipments and customs weeks, rolls both sides up to freight
and customs tables and compares any two tables key by key.

Layout:

* ``functions``  – column expressions (parsing, text, number text, aggregates)
* ``sources``    – table sets, the source manifest, workbook cells
* ``operators``  – normalise, validate, link, roll up, reconcile, report, audits
* ``plans``      – the whole reconciliation plan and the named jobs
* ``sinks``      – writers for results and reports
* ``streaming``  – incremental and streaming variants of the jobs
"""

from ledgermatch.errors import (
    LedgerMatchError,
    MissingSourceError,
    RuleError,
    SchemaMismatchError,
    SourceNotReadyError,
)

__all__ = [
    "LedgerMatchError",
    "MissingSourceError",
    "RuleError",
    "SchemaMismatchError",
    "SourceNotReadyError",
]
