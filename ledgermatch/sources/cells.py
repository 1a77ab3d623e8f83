"""Reading bills out of decoded worksheet cells.

Workbooks arrive as a long table of cells ``(path, sheet, row_no, col,
cell_type, value)`` (see ``sources.workbook`` for decoding xlsx bytes). A bill
sheet has a title, a header row holding the layout's labels, data rows under
it and a total row at the end. The steps here find the header row, map each
field to its column, bound the data rows by the primary column and pivot the
region into raw bill rows of the wb-family shape. All steps are joins and
aggregations over the cells; the per-source control rows (labels, regions,
column maps) are small: they are written once per input to the shared work
folder and joined to the cells as broadcasts while under Spark's size
threshold.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions.dates import serial_day_date
from ledgermatch.functions.numbers import plain_decimal
from ledgermatch.functions.sqltext import sql_plain_decimal
from ledgermatch.sources.manifest import WB_FAMILY, source_manifest
from ledgermatch.session import sub_dir
from ledgermatch.sources.tables import TableSet

NUMBER_TYPES = ("int", "float")

# Fields of the wb-family raw row, in order, with the kind of value each takes.
WB_RAW_TEXT_FIELDS = ("ship_date", "waybill_no", "shipment_nos", "warehouse_code", "unit_price", "fee_type")
WB_RAW_NUMBER_FIELDS = ("n_pieces", "chargeable_weight", "amount")
WB_RAW_ROW = [
    ("source_id", "bigint"), ("seq_no", "int"), ("ship_date", "string"), ("waybill_no", "string"),
    ("shipment_nos", "string"), ("warehouse_code", "string"), ("n_pieces", "double"),
    ("chargeable_weight", "double"), ("unit_price", "string"), ("fee_type", "string"), ("amount", "double"),
]


def column_order(col: Column) -> Column:
    """Sort key of worksheet column names: A < B < … < Z < AA < AB."""
    return F.struct(F.length(col), col)


def list_sheets(cells: DataFrame) -> DataFrame:
    """Worksheets of the decoded workbooks with their extent."""
    return (cells.groupBy("path", "sheet")
                 .agg(F.count(F.lit(1)).alias("n_cells"),
                      F.min("row_no").alias("first_row"),
                      F.max("row_no").alias("last_row"),
                      F.count_if(F.col("cell_type") == "string").alias("n_string_cells")))


def convert_cells(cells: DataFrame) -> DataFrame:
    """Typed value of every cell: text, number, calendar date or truth value."""
    t = F.col("cell_type")
    v = F.col("value")
    number = F.when(t.isin(*NUMBER_TYPES), v.try_cast("double"))
    date = F.when(t == "datetime", serial_day_date(v))
    truth = F.when(t == "bool", F.when(v.isin("true", "1"), F.lit(True)).when(v.isin("false", "0"), F.lit(False)))
    return cells.select("path", "sheet", "row_no", "col", "cell_type",
                        F.when(t == "string", v).alias("text_value"),
                        number.alias("number_value"),
                        date.alias("date_value"),
                        truth.alias("bool_value"))


def control_table(tables: TableSet, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a stage read by several later plans once and cut its lineage.

    The table goes to the session's shared work folder (one job) and is read
    back, so later plans do not repeat the cell scans that produced it, and a
    lost executor loses nothing.
    """
    path = sub_dir(df.sparkSession, "ledgermatch-control", tables.run_id, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def xlsx_labels(tables: TableSet) -> DataFrame:
    """Effective labels of the chosen workbook sources."""
    return tables.derived("xlsx_labels", lambda: (
        source_manifest(tables)
        .where(F.col("file_format") == "xlsx")
        .select("source_id", "layout", "path", "sheet", "field", "label", "is_primary")))


def locate_header_row(tables: TableSet, _building: bool = False) -> DataFrame:
    """First row of each chosen workbook source holding every expected label.

    A label counts when a string cell of that row equals it exactly. Sources
    whose sheet has no such row (or no cells) get a null header row.
    """
    if not _building:
        return tables.derived("locate_header_row",
                              lambda: control_table(tables, "header_rows", locate_header_row(tables, True)))
    labels = xlsx_labels(tables)
    wanted = labels.groupBy("source_id", "path", "sheet").agg(F.count_distinct("label").alias("n_labels"))
    label_keys = labels.select("source_id", "path", "sheet", "label").distinct()
    strings = tables.sheet_cells.where(F.col("cell_type") == "string").select("path", "sheet", "row_no", "value")
    hits = (strings.join(label_keys, (strings["path"] == label_keys["path"])
                         & (strings["sheet"] == label_keys["sheet"])
                         & (strings["value"] == label_keys["label"]), "inner")
                   .groupBy("source_id", "row_no")
                   .agg(F.count_distinct("label").alias("n_hit")))
    headers = (hits.join(wanted.select("source_id", "n_labels"), "source_id")
                   .where(F.col("n_hit") == F.col("n_labels"))
                   .groupBy("source_id").agg(F.min("row_no").alias("header_row")))
    sources = tables.bill_sources.where(F.col("chosen") & (F.col("file_format") == "xlsx"))
    return (sources.select("source_id", "path", "sheet")
                   .join(headers, "source_id", "left")
                   .select("source_id", "path", "sheet", F.col("header_row").cast("int")))


def header_column_map(tables: TableSet, headers: DataFrame | None = None) -> DataFrame:
    """Column of each field's label in the header row (leftmost when repeated)."""
    if headers is None:
        return tables.derived("header_column_map", lambda: control_table(
            tables, "column_map", header_column_map(tables, locate_header_row(tables))))
    labels = xlsx_labels(tables)
    keys = (
        headers.where(F.col("header_row").isNotNull())
               .join(labels.select("source_id", "field", "label"), "source_id"))
    strings = tables.sheet_cells.where(F.col("cell_type") == "string").select("path", "sheet", "row_no", "col", "value")
    hits = strings.join(keys, (strings["path"] == keys["path"]) & (strings["sheet"] == keys["sheet"])
                        & (strings["row_no"] == keys["header_row"]) & (strings["value"] == keys["label"]), "inner")
    return (hits.groupBy("source_id", "field", "label")
                .agg(F.min_by("col", column_order(F.col("col"))).alias("col"))
                .select("source_id", "field", "label", "col"))


def bound_region(tables: TableSet, headers: DataFrame | None = None,
                 columns: DataFrame | None = None) -> DataFrame:
    """Data rows of each source: under the header while the primary column keeps its type.

    The region starts right under the header when that row has a primary cell
    and ends before the first row whose primary cell is missing or of another
    type than the first one (so a text total row under numbered rows is out).
    """
    if headers is None and columns is None:
        return tables.derived("bound_region", lambda: control_table(
            tables, "region", bound_region(tables, locate_header_row(tables), header_column_map(tables))))
    headers = headers if headers is not None else locate_header_row(tables)
    columns = columns if columns is not None else header_column_map(tables)
    primary_fields = xlsx_labels(tables).where(F.col("is_primary")).select("source_id", "field")
    primary = (headers.where(F.col("header_row").isNotNull())
                      .join(columns.join(primary_fields, ["source_id", "field"]).select("source_id", "col"),
                            "source_id", "left")
                      .withColumnRenamed("col", "primary_col"))
    keys = primary.where(F.col("primary_col").isNotNull())
    cells = tables.sheet_cells.select("path", "sheet", "row_no", "col", "cell_type")
    col_cells = (cells.join(keys, (cells["path"] == keys["path"]) & (cells["sheet"] == keys["sheet"])
                            & (cells["col"] == keys["primary_col"]) & (cells["row_no"] > keys["header_row"]), "inner")
                      .select("source_id", "header_row", "row_no", "cell_type")
                      .dropDuplicates(["source_id", "row_no"]))
    first = (col_cells.where(F.col("row_no") == F.col("header_row") + 1)
                      .select("source_id", F.col("row_no").alias("first_row"), F.col("cell_type").alias("first_type")))
    # rows of the first type, numbered in order: a run without gaps keeps
    # row_no - position constant, and the region is the run holding first_row
    same = (col_cells.join(first, "source_id")
                     .where(F.col("cell_type") == F.col("first_type"))
                     .withColumn("_run", F.col("row_no") - F.row_number().over(
                         Window.partitionBy("source_id").orderBy("row_no"))))
    last = (same.where(F.col("_run") == F.col("first_row") - 1)
                .groupBy("source_id").agg(F.max("row_no").alias("last_row")))
    return (primary.join(first.select("source_id", "first_row"), "source_id", "left")
                   .join(last, "source_id", "left")
                   .select("source_id", "path", "sheet", F.col("header_row").cast("int"), "primary_col",
                           F.col("first_row").cast("int"), F.col("last_row").cast("int"),
                           (F.col("last_row") - F.col("first_row") + 1).cast("int").alias("n_rows")))


def infer_column_types(tables: TableSet, region: DataFrame | None = None,
                       columns: DataFrame | None = None) -> DataFrame:
    """Column type of each field inside the data region.

    One type among the present cells gives that type; two or more, or no cell
    at all, give 'string'.
    """
    columns = columns if columns is not None else header_column_map(tables)
    region = region if region is not None else bound_region(tables)
    keys = (
        region.where(F.col("first_row").isNotNull())
              .select("source_id", "path", "sheet", "first_row", "last_row")
              .join(columns.select("source_id", "field", "col"), "source_id"))
    cells = tables.sheet_cells.select("path", "sheet", "row_no", "col", "cell_type")
    hits = (cells.join(keys, (cells["path"] == keys["path"]) & (cells["sheet"] == keys["sheet"])
                       & (cells["col"] == keys["col"]) & cells["row_no"].between(keys["first_row"], keys["last_row"]),
                       "inner")
                 .dropDuplicates(["source_id", "field", "row_no"])
                 .groupBy("source_id", "field")
                 .agg(F.count(F.lit(1)).alias("n_cells"),
                      F.count_distinct("cell_type").alias("_n_types"),
                      F.min("cell_type").alias("_type")))
    return (keys.select("source_id", "field", "col")
                .join(hits, ["source_id", "field"], "left")
                .select("source_id", "field", "col",
                        F.when(F.col("_n_types") == 1, F.col("_type")).otherwise(F.lit("string")).alias("inferred_type"),
                        F.coalesce(F.col("n_cells"), F.lit(0)).cast("bigint").alias("n_cells")))


def cells_to_bill_lines(tables: TableSet, region: DataFrame | None = None,
                        columns: DataFrame | None = None) -> DataFrame:
    """Raw wb-family bill rows from the data regions of chosen workbook bill sheets.

    Text fields take the cell text unchanged (numbers as their text, serial
    dates as yyyy/MM/dd); number fields take numeric cells and plain decimal
    texts. A field the layout lacks, or a missing cell, gives null.
    """
    columns = columns if columns is not None else header_column_map(tables)
    region = region if region is not None else bound_region(tables)
    wb_sources = (tables.bill_sources.where(F.col("chosen") & (F.col("file_format") == "xlsx")
                                            & F.col("layout").isin(list(WB_FAMILY)))
                  .select("source_id"))
    keys = (
        region.where(F.col("first_row").isNotNull())
              .join(wb_sources, "source_id")
              .select("source_id", "path", "sheet", "first_row", "last_row")
              .join(columns.select("source_id", "field", "col"), "source_id"))
    cells = tables.sheet_cells.select("path", "sheet", "row_no", "col", "cell_type", "value")
    hits = (cells.join(keys, (cells["path"] == keys["path"]) & (cells["sheet"] == keys["sheet"])
                       & (cells["col"] == keys["col"]) & cells["row_no"].between(keys["first_row"], keys["last_row"]),
                       "inner")
                 .select("source_id", "row_no", "field", "cell_type", "value"))
    t, v = F.col("cell_type"), F.col("value")
    text = F.when(t == "datetime", F.date_format(serial_day_date(v), "yyyy/MM/dd")).otherwise(v)
    number = (F.when(t.isin(*NUMBER_TYPES), v.try_cast("double"))
               .when(t == "string", plain_decimal(v)))
    seq = v.try_cast("double").try_cast("int")
    typed = hits.select("source_id", "row_no", "field", text.alias("_text"), number.alias("_number"), seq.alias("_seq"))

    def pick(field: str, value: str) -> Column:
        return F.max(F.when(F.col("field") == field, F.col(value)))

    aggs = [pick("seq_no", "_seq").alias("seq_no")]
    aggs += [pick(f, "_text").alias(f) for f in WB_RAW_TEXT_FIELDS]
    aggs += [pick(f, "_number").alias(f) for f in WB_RAW_NUMBER_FIELDS]
    rows = typed.groupBy("source_id", "row_no").agg(*aggs)
    return rows.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in WB_RAW_ROW])


# SQL statements of the same rules (DuckDB dialect), used to test the jobs.
# They read the ``manifest`` statement of ``sources.manifest``.
_NUM = ("case when c.cell_type in ('int', 'float') then try_cast(c.value as double) "
        "when c.cell_type = 'string' then " + sql_plain_decimal("c.value") + " end")
_TXT = ("case when c.cell_type = 'datetime' then strftime(date '1899-12-30' + "
        "trunc(try_cast(c.value as double))::int, '%Y/%m/%d') else c.value end")

CELLS_CTES = [
    ("xlsx_labels", """
select source_id, layout, path, sheet, field, label, is_primary from manifest where file_format = 'xlsx'"""),
    ("header_hits", """
select x.source_id, c.row_no, count(distinct x.label) as n_hit
from xlsx_labels x join sheet_cells c
  on c.path = x.path and c.sheet = x.sheet and c.cell_type = 'string' and c.value = x.label
group by x.source_id, c.row_no"""),
    ("header_rows", """
select s.source_id, s.path, s.sheet,
       (select min(h.row_no) from header_hits h
        where h.source_id = s.source_id
          and h.n_hit = (select count(distinct w.label) from xlsx_labels w where w.source_id = s.source_id))::int
         as header_row
from bill_sources s where s.chosen and s.file_format = 'xlsx'"""),
    ("column_map", """
select x.source_id, x.field, x.label, first(c.col order by length(c.col), c.col) as col
from header_rows h join xlsx_labels x on x.source_id = h.source_id
join sheet_cells c on c.path = h.path and c.sheet = h.sheet and c.row_no = h.header_row
  and c.cell_type = 'string' and c.value = x.label
group by x.source_id, x.field, x.label"""),
    ("primary_cols", """
select h.source_id, h.path, h.sheet, h.header_row, m.col as primary_col
from header_rows h left join (
  select cm.source_id, cm.col from column_map cm
  join xlsx_labels x on x.source_id = cm.source_id and x.field = cm.field where x.is_primary) m
  on m.source_id = h.source_id
where h.header_row is not null"""),
    ("primary_cells", """
select distinct p.source_id, c.row_no, c.cell_type
from primary_cols p join sheet_cells c
  on c.path = p.path and c.sheet = p.sheet and c.col = p.primary_col and c.row_no > p.header_row"""),
    ("first_cells", """
select p.source_id, c.row_no as first_row, c.cell_type as first_type
from primary_cols p join primary_cells c on c.source_id = p.source_id and c.row_no = p.header_row + 1"""),
    ("region_stop", """
select f.source_id, min(cand.r) as stop
from first_cells f join (
  select source_id, first_row + 1 as r from first_cells
  union all
  select c.source_id, c.row_no + 1 from primary_cells c
  join first_cells f3 on f3.source_id = c.source_id and c.cell_type = f3.first_type and c.row_no >= f3.first_row
) cand on cand.source_id = f.source_id
where not exists (select 1 from primary_cells c2
                  where c2.source_id = f.source_id and c2.row_no = cand.r and c2.cell_type = f.first_type)
group by f.source_id"""),
    ("region", """
select p.source_id, p.path, p.sheet, p.header_row::int as header_row, p.primary_col, f.first_row::int as first_row,
       (b.stop - 1)::int as last_row, (b.stop - f.first_row)::int as n_rows
from primary_cols p left join first_cells f on f.source_id = p.source_id
left join region_stop b on b.source_id = p.source_id"""),
    ("workbook_raw_rows", f"""
select rc.source_id::bigint as source_id,
       max(case when rc.field = 'seq_no' then trunc(try_cast(rc.value as double))::int end) as seq_no,
       max(case when rc.field = 'ship_date' then rc.txt end) as ship_date,
       max(case when rc.field = 'waybill_no' then rc.txt end) as waybill_no,
       max(case when rc.field = 'shipment_nos' then rc.txt end) as shipment_nos,
       max(case when rc.field = 'warehouse_code' then rc.txt end) as warehouse_code,
       max(case when rc.field = 'n_pieces' then rc.num end) as n_pieces,
       max(case when rc.field = 'chargeable_weight' then rc.num end) as chargeable_weight,
       max(case when rc.field = 'unit_price' then rc.txt end) as unit_price,
       max(case when rc.field = 'fee_type' then rc.txt end) as fee_type,
       max(case when rc.field = 'amount' then rc.num end) as amount
from (select r.source_id, c.row_no, m.field, c.value, {_TXT} as txt, {_NUM} as num
      from region r join bill_sources s on s.source_id = r.source_id
      join column_map m on m.source_id = r.source_id
      join sheet_cells c on c.path = r.path and c.sheet = r.sheet and c.col = m.col
        and c.row_no between r.first_row and r.last_row
      where s.chosen and s.layout in ('wb', 'grt', 'jm')) rc
group by rc.source_id, rc.row_no"""),
]

LIST_SHEETS_SQL = """
select path, sheet, count(*) as n_cells, min(row_no) as first_row, max(row_no) as last_row,
       count(*) filter (where cell_type = 'string') as n_string_cells
from sheet_cells group by path, sheet
"""

CONVERT_CELLS_SQL = """
select path, sheet, row_no, col, cell_type,
       case when cell_type = 'string' then value end as text_value,
       case when cell_type in ('int', 'float') then try_cast(value as double) end as number_value,
       case when cell_type = 'datetime' then date '1899-12-30' + trunc(try_cast(value as double))::int end
         as date_value,
       case when cell_type = 'bool' then case when value in ('true', '1') then true
                                              when value in ('false', '0') then false end end as bool_value
from sheet_cells
"""

INFER_COLUMN_TYPES_SQL_FINAL = """
select m.source_id, m.field, m.col,
       case when count(distinct c.cell_type) = 1 then min(c.cell_type) else 'string' end as inferred_type,
       count(c.cell_type) as n_cells
from region r join column_map m on m.source_id = r.source_id
left join (select distinct path, sheet, row_no, col, cell_type from sheet_cells) c
  on c.path = r.path and c.sheet = r.sheet and c.col = m.col and c.row_no between r.first_row and r.last_row
where r.first_row is not null
group by m.source_id, m.field, m.col
"""
