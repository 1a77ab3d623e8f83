"""Tables delivered as delimited text, and header labels renamed to fields."""

from __future__ import annotations

import pytest

from compare import spark_rows
from conftest import data_folder
from ledgermatch.errors import SchemaMismatchError
from ledgermatch.operators.normalise import normalise_ledger, normalise_wb_family
from ledgermatch.sources.manifest import effective_labels, rename_by_labels
from ledgermatch.sources.tables import CSV_READ_OPTIONS, RAW_SCHEMAS, TableSet, read_csv_table


@pytest.mark.parametrize("table,normalise", [("wb_bill_lines", normalise_wb_family),
                                             ("ledger_lines", normalise_ledger)])
def test_csv_tables_normalise_like_parquet(spark, scratch, table, normalise):
    folder = data_folder("odd")
    parquet = TableSet(spark, folder)
    path = str(scratch / f"csv-{table}")
    parquet.table(table).write.mode("overwrite").options(**CSV_READ_OPTIONS).csv(path)
    csv = parquet.with_table(table, read_csv_table(spark, table, path))
    assert csv.table(table).schema.simpleString() == spark.createDataFrame([], RAW_SCHEMAS[table]).schema.simpleString()
    assert sorted(spark_rows(normalise(csv)), key=str) == sorted(spark_rows(normalise(parquet)), key=str)


def test_rename_by_labels_is_simultaneous_and_strict(spark):
    # made-up header row of a bill sheet
    df = spark.createDataFrame([("2026/4/4", "WB1", "x")], "`发货日期` string, `运单号` string, `备注` string")
    labels = effective_labels({"ship_date": "日期", "waybill_no": "运单号"},
                              [("日期", "发货日期"), ("未知列", "备注")])
    assert labels == {"ship_date": "发货日期", "waybill_no": "运单号"}
    out = rename_by_labels(df, labels)
    assert out.columns == ["ship_date", "waybill_no"] and out.first() == ("2026/4/4", "WB1")
    swapped = spark.createDataFrame([(1, 2)], "a int, b int")
    assert rename_by_labels(swapped, {"a": "b", "b": "a"}).first() == (2, 1)
    with pytest.raises(SchemaMismatchError):
        rename_by_labels(df, {"ship_date": "日期"})
