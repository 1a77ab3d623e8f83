"""Why a workbook sheet has no header row: its closest row and the labels that row lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.sources.cells import column_order, locate_header_row, xlsx_labels
from ledgermatch.sources.tables import TableSet


def header_label_gaps(tables: TableSet) -> DataFrame:
    """One row per field whose label the closest row lacks, for every workbook source without header row.

    Sources count whether chosen or not. The closest row is the one whose text
    cells equal the most distinct labels, the upper one on a tie; where no cell
    equals a label (or the sheet cannot be read) it is null and all fields are
    listed. ``other_texts`` are that row's texts that are no label, from left
    to right: candidates for a header override.
    """
    workbooks = tables.bill_sources.where(F.col("file_format") == "xlsx").withColumn("chosen", F.lit(True))
    every = tables.with_table("bill_sources", workbooks)
    lost = locate_header_row(every).where(F.col("header_row").isNull()).select("source_id", "path", "sheet")
    labels = xlsx_labels(every).join(lost.select("source_id"), "source_id", "left_semi")
    texts = (every.sheet_cells.where(F.col("cell_type") == "string")
                  .join(lost, ["path", "sheet"]).select("source_id", "row_no", "col", F.col("value").alias("label")))
    known = labels.select("source_id", "label").distinct()
    closest = (texts.join(known, ["source_id", "label"])
                    .groupBy("source_id", "row_no").agg(F.count_distinct("label").alias("_n"))
                    .groupBy("source_id").agg(F.max_by("row_no", F.struct("_n", -F.col("row_no"))).alias("closest_row")))
    row_texts = (texts.join(closest, "source_id").where(F.col("row_no") == F.col("closest_row"))
                      .groupBy("source_id", "label").agg(F.min(column_order(F.col("col"))).alias("_place")))
    others = (row_texts.join(known, ["source_id", "label"], "left_anti")
                       .groupBy("source_id").agg(F.array_sort(F.collect_list(F.struct("_place", "label"))).alias("_o")))
    return (labels.join(row_texts.select("source_id", "label"), ["source_id", "label"], "left_anti")
                  .join(closest, "source_id", "left").join(others, "source_id", "left")
                  .select("source_id", "path", "sheet", F.col("closest_row").cast("int"), "field", "label",
                          F.when(F.col("closest_row").isNotNull(),
                                 F.coalesce(F.col("_o.label"), F.array().cast("array<string>"))).alias("other_texts")))
