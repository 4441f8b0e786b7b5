"""Jobs over spreadsheet workbooks: stock counts of stores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import fs
from sluice.errors import ERROR_COL, PARSE_ERROR, error_struct
from sluice.session import load_table, scratch_path
from sluice.sinks.buckets import BucketedTable
from sluice.sinks.errors import store_errors
from sluice.sources.excel import read_workbooks, workbook_cells

STOCK_COLUMNS = {"A": ("sku", "string"), "B": ("description", "string"), "C": ("counted", "int"),
                 "D": ("unit_cost", "double"), "E": ("discontinued", "boolean")}


def read_excel(spark: SparkSession, folder: str, errors_path: str | None = None) -> DataFrame:
    """Stock lines of every workbook; damaged files, missing sheets and lines with bad cells go to the error dataset."""
    files = load_table(spark, folder, "workbooks").select("path", "content")
    rows, rejects = read_workbooks(files, "Stock", STOCK_COLUMNS, skip_first_row=True)
    store_errors(spark, errors_path, rejects)
    return rows.select("file", "sku", "description", "counted", "unit_cost", "discontinued")


CURRENT_STOCK = T.StructType([
    T.StructField("store", T.StringType()), T.StructField("sku", T.StringType()), T.StructField("counted", T.IntegerType()),
    T.StructField("unit_cost", T.DoubleType()), T.StructField("path", T.StringType()), T.StructField("file_modified", T.TimestampType()),
    T.StructField("row", T.LongType())])


def _cell_number(letter: str) -> Column:
    """The number in a cell; text counts if it is wholly a decimal number."""
    text = F.col("cells")[letter]
    return F.when(~F.array_contains("texts", letter) | text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def stock_workbooks_to_current_stock(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Keep the newest count of every item in every store from the workbooks that were not read before.

    The newest file that has an accepted row of an item decides, and in it the
    last such row.  Rows without an item or with a count or cost that isn't
    such a number, and files that can't be read, go to ``errors`` below
    ``base``.  Files are put on the list of read ones after the table is
    stored; a run that stops before reads them again, which changes nothing.
    """
    root = base or scratch_path(spark, "current_stock")
    files, seen = load_table(spark, folder, "workbooks"), f"{root}/processed"
    if fs.exists(spark, seen):
        files = files.join(spark.read.parquet(seen), "path", "left_anti")
    staged = scratch_path(spark, "stock_cells")
    workbook_cells(files, "Stock", skip_first_row=True).write.parquet(staged)
    cells = spark.read.parquet(staged).where(F.exists(F.map_values("cells"), lambda text: text != "") | F.col("problem").isNotNull())

    filled = lambda letter: F.coalesce(F.col("cells")[letter] != "", F.lit(False))
    counted, cost = _cell_number("C"), _cell_number("D")
    whole = counted.try_cast("int")
    wrong = (F.when(F.col("problem").isNotNull(), F.col("problem")).when(~(filled("A") & F.array_contains("texts", "A")), "no item in column A")
             .when(filled("C") & ~F.coalesce(whole == counted, F.lit(False)), "column C is no whole number").when(filled("D") & cost.isNull(), "column D is no number"))
    rows = cells.select("file", "sheet", "row", "cells", F.col("cells")["A"].alias("sku"), whole.alias("counted"), cost.alias("unit_cost"),
                        F.when(wrong.isNotNull(), error_struct(PARSE_ERROR, wrong, "current_stock")).alias(ERROR_COL))
    store_errors(spark, f"{root}/errors", rows.where(F.col(ERROR_COL).isNotNull()).select("file", "sheet", "row", "cells", ERROR_COL))
    times = files.select(F.col("path").alias("file"), "file_modified")
    changes = rows.where(F.col(ERROR_COL).isNull()).join(times, "file").select(
        F.regexp_extract("file", "/landing/stock/([^/]+)/", 1).alias("store"), "sku", "counted", "unit_cost", F.col("file").alias("path"), "file_modified", "row")
    table = BucketedTable(spark, f"{root}/table", ["store", "sku"], CURRENT_STOCK)
    table.upsert(changes, ["file_modified", "path", "row"])
    files.select("path").write.mode("append").parquet(seen)
    return table.read().select("store", "sku", "counted", "unit_cost", "path")
