"""The source manifest: which delivered files take part in a run, and how to read them.

``bill_sources`` holds one row per delivered bill or ledger file (sheet) with
its layout, forwarder, year and header overrides, and whether the user chose
it for the run. ``layout_labels`` holds the header labels each layout expects.
Both are control tables, one row per file or per layout field; Spark
broadcasts them into joins with the data tables while their size stays under
the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.errors import MissingSourceError, SchemaMismatchError
from ledgermatch.sources.tables import TableSet

CARRIER_LAYOUTS = ("wb", "grt", "jm", "ts", "ddd", "jyd")
WB_FAMILY = ("wb", "grt", "jm")
OWN_LAYOUTS = ("ledger",)


def chosen_sources(tables: TableSet, layouts: Iterable[str] | None = None) -> DataFrame:
    """Chosen rows of the manifest, optionally of some layouts only."""
    src = tables.bill_sources.where(F.col("chosen"))
    if layouts is not None:
        src = src.where(F.col("layout").isin(list(layouts)))
    return src


def attach_sources(lines: DataFrame, tables: TableSet, layouts: Iterable[str]) -> DataFrame:
    """Keep the lines of chosen sources of ``layouts`` and add their attributes.

    Adds ``layout``, ``forwarder`` and ``bill_year`` of the source. The manifest
    side is broadcast when its size allows, so the lines are not shuffled.
    """
    src = chosen_sources(tables, layouts).select(
        "source_id", "layout", F.col("forwarder").alias("_src_forwarder"), "bill_year")
    return lines.join(src, "source_id", "inner")


def layout_fields(tables: TableSet) -> DataFrame:
    """One row per (layout, field): the preset label, position and primary flag."""
    return (tables.layout_labels
            .select("layout", "field", "label", "position", "is_primary")
            .dropDuplicates(["layout", "field"]))


def source_manifest(tables: TableSet) -> DataFrame:
    """Effective header label of every field of every chosen source.

    The preset label of the layout is replaced by the ``actual`` of a header
    override whose ``label`` equals it exactly; when several overrides match,
    the last in list order wins. Overrides naming labels the layout lacks are
    ignored, and sources whose layout has no labels give no rows.
    """
    src = chosen_sources(tables)
    overrides = (src.select(F.col("source_id").alias("_ov_source"),
                            F.posexplode("header_overrides").alias("_ov_pos", "_ov"))
                    .select("_ov_source", "_ov_pos", F.col("_ov.label").alias("_ov_label"),
                            F.col("_ov.actual").alias("_ov_actual"))
                    .groupBy("_ov_source", "_ov_label")
                    .agg(F.max_by("_ov_actual", "_ov_pos").alias("_ov_actual")))
    fields = layout_fields(tables)
    with_fields = src.join(fields, "layout", "inner")
    rows = (with_fields.join(overrides, (with_fields["source_id"] == overrides["_ov_source"])
                             & (with_fields["label"] == overrides["_ov_label"]), "left")
                       .select("source_id", "layout", "side", "forwarder", "file_format", "path",
                               "sheet", "bill_year", "field",
                               F.coalesce(F.col("_ov_actual"), F.col("label")).alias("label"),
                               "position", "is_primary"))
    return rows


def rename_by_labels(df: DataFrame, labels: dict[str, str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns named by header labels renamed to field names, all at once.

    ``labels`` maps field → label (a layout's preset labels with a source's
    overrides applied, see ``effective_labels``). Every label must be a column
    of ``df``; only the mapped columns (and ``keep``) remain. One ``select``
    renames simultaneously, so a label equal to another field's name is safe.
    """
    missing = [label for label in labels.values() if label not in df.columns]
    if missing:
        raise SchemaMismatchError(f"header labels not found: {missing}")
    return df.select(*[F.col(c) for c in keep], *[F.col(label).alias(field) for field, label in labels.items()])


def effective_labels(preset: dict[str, str], overrides: list[tuple[str, str]]) -> dict[str, str]:
    """A layout's field → label map after a source's (label, actual) overrides.

    An override whose label is not one of the preset labels is ignored; when
    several match, the last wins.
    """
    by_label = {}
    for label, actual in overrides:
        by_label[label] = actual
    return {field: by_label.get(label, label) for field, label in preset.items()}


def chosen_layouts(tables: TableSet) -> set[str]:
    """Layouts of the chosen sources (a few values, read once per table set)."""
    return tables.derived("chosen_layouts", lambda: {
        r["layout"] for r in chosen_sources(tables).select("layout").distinct().collect()})


def workbook_layouts(tables: TableSet) -> set[str]:
    """Layouts that some chosen workbook source has (a few values, read once per table set)."""
    return tables.derived("workbook_layouts", lambda: {
        r["layout"] for r in chosen_sources(tables).where(F.col("file_format") == "xlsx")
        .select("layout").distinct().collect()})


def require_sides(tables: TableSet) -> None:
    """Fail before any data is read if a side has no chosen source.

    Reads only the manifest (a handful of rows per delivered file).
    """
    sides = chosen_layouts(tables)
    if not sides & set(CARRIER_LAYOUTS):
        raise MissingSourceError("no chosen carrier bill source")
    if not sides & set(OWN_LAYOUTS):
        raise MissingSourceError("no chosen own ledger source")


# SQL statement of the same rules (DuckDB dialect), used to test the jobs.
LAYOUT_FIELDS_SQL = "select distinct layout, field, label, position, is_primary from layout_labels"

SOURCE_MANIFEST_SQL = """
select s.source_id, s.layout, s.side, s.forwarder, s.file_format, s.path, s.sheet, s.bill_year, f.field,
       coalesce(list_filter(s.header_overrides, lambda o: o.label = f.label)[-1].actual, f.label) as label,
       f.position, f.is_primary
from bill_sources s join layout_fields f on f.layout = s.layout
where s.chosen
"""
