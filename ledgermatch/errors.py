"""Typed failures, raised while a plan is built so that nothing is read or written."""


class LedgerMatchError(Exception):
    """Base class of all failures raised by the library."""


class MissingSourceError(LedgerMatchError):
    """A side of the reconciliation has no chosen source."""


class SourceNotReadyError(LedgerMatchError):
    """A chosen source cannot be read with its layout's schema."""


class RuleError(LedgerMatchError):
    """A comparison rule map is malformed (e.g. not exactly one key)."""


class SchemaMismatchError(LedgerMatchError):
    """A table's columns differ from what an operator expects."""
