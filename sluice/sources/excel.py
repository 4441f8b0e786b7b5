"""Bulk ingest of spreadsheet workbooks (``.xlsx``).

Files are listed with Spark's ``binaryFile`` source and each workbook is
opened in an Arrow-batched task with the standard library (``zipfile`` and
``ElementTree``): one sheet, picked by name or index, becomes rows of cell
text keyed by column letter.  Picking, renaming and typing columns, row
limits and error routing are Spark expressions on those rows.  A missing
cell is NULL; formula and error cells are skipped (NULL).  A workbook that can't be read
or lacks the sheet is one rejected row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.errors import ERROR_COL, PARSE_ERROR, apply_error_policy, error_struct

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_ROWS = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row", T.LongType()), T.StructField("data_row", T.LongType()),
    T.StructField("cells", T.MapType(T.StringType(), T.StringType())), T.StructField("texts", T.ArrayType(T.StringType())),
    T.StructField("problem", T.StringType()),
])


class EmptyRow(ValueError):
    """An empty row in a sheet that must not have any."""


def _sheet_rows(content: bytes, sheet, skip_first_row: bool, terminate_if_empty_row: bool):
    """``(sheet name, [(row number, data row index, {letter: text}, letters of text cells)])`` of one workbook."""
    import io
    import re
    import xml.etree.ElementTree as ET
    import zipfile

    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = [(s.get("name"), s.get(f"{_REL}id")) for s in book.iter(f"{_NS}sheet")]
        rels = {r.get("Id"): r.get("Target") for r in ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
                .iter(f"{_PKG}Relationship")}
        if isinstance(sheet, int):
            if sheet >= len(sheets):
                return None, []
            name, rid = sheets[sheet]
        else:
            match = [s for s in sheets if s[0] == sheet]
            if not match:
                return None, []
            name, rid = match[0]
        target = rels[rid].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_NS}t")))
        root = ET.fromstring(z.read(target))
    rows, last, index = [], None, 0
    for row in root.iter(f"{_NS}row"):
        number = int(row.get("r"))
        if terminate_if_empty_row and last is not None and number > last + 1:
            raise EmptyRow(f"empty row before row {number} in sheet {name}")
        last = number
        cells, texts = {}, []
        for c in row.iter(f"{_NS}c"):
            letter = re.match(r"[A-Z]+", c.get("r")).group(0)
            kind = c.get("t")
            if kind == "e" or c.find(f"{_NS}f") is not None:
                continue
            if kind == "inlineStr":
                cells[letter] = "".join(t.text or "" for t in c.iter(f"{_NS}t"))
                texts.append(letter)
                continue
            v = c.find(f"{_NS}v")
            if v is None or v.text is None:
                continue
            if kind == "s":
                cells[letter] = shared[int(v.text)]
                texts.append(letter)
            elif kind == "b":
                cells[letter] = "true" if v.text == "1" else "false"
            else:
                cells[letter] = v.text
        if skip_first_row and index == 0 and not rows:
            skip_first_row = False
            continue
        if terminate_if_empty_row and not cells:
            raise EmptyRow(f"empty row {number} in sheet {name}")
        index += 1
        rows.append((number, index, cells, texts))
    return name, rows


def workbook_cells(files: DataFrame, sheet, skip_first_row: bool = False,
                   terminate_if_empty_row: bool = False) -> DataFrame:
    """Rows of cell text, one per sheet row, from ``binaryFile`` rows (path, content).

    ``texts`` lists the letters of the cells that hold text rather than a number.

    A workbook without readable rows to give has one row that names its ``problem``.
    """
    schema = pa.schema([pa.field("file", pa.string()), pa.field("sheet", pa.string()),
                        pa.field("row", pa.int64()), pa.field("data_row", pa.int64()),
                        pa.field("cells", pa.map_(pa.string(), pa.string())), pa.field("texts", pa.list_(pa.string())),
                        pa.field("problem", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rec in batch.to_pylist():
                try:
                    name, rows = _sheet_rows(rec["content"], sheet, skip_first_row, terminate_if_empty_row)
                    problem = f"no sheet {sheet}" if name is None else None
                except EmptyRow:
                    raise
                except Exception as error:  # a damaged file can fail in any part of its archive, XML or references
                    problem = f"unreadable workbook: {error}"
                if problem:
                    out.append({"file": rec["path"], "problem": problem})
                    continue
                out.extend({"file": rec["path"], "sheet": name, "row": n, "data_row": i,
                            "cells": list(cells.items()), "texts": texts} for n, i, cells, texts in rows)
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return files.select("path", "content").mapInArrow(run, CELL_ROWS)


def read_excel(spark: SparkSession, path: str, sheet, columns: Mapping[str, tuple[str, str]],
               file_pattern: str = "*.xlsx", skip_first_row: bool = False, terminate_if_empty_row: bool = False,
               rows_limit: int | None = None, on_error: str = "route") -> tuple[DataFrame, DataFrame | None]:
    """Read one sheet (name or 0-based index) from every workbook under ``path``; see ``read_workbooks``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", file_pattern)
             .option("recursiveFileLookup", "true").load(path))
    return read_workbooks(files, sheet, columns, skip_first_row, terminate_if_empty_row, rows_limit, on_error)


def read_workbooks(files: DataFrame, sheet, columns: Mapping[str, tuple[str, str]], skip_first_row: bool = False,
                   terminate_if_empty_row: bool = False, rows_limit: int | None = None,
                   on_error: str = "route") -> tuple[DataFrame, DataFrame | None]:
    """Read one sheet (name or 0-based index) from workbooks given as rows of ``path`` and ``content``.

    ``columns`` maps column letters to ``(output name, type)``; ``file`` and
    ``sheet`` are added.  ``rows_limit`` keeps the first data rows of each
    file.  A row whose non-empty cell does not convert, and a workbook that is
    damaged or lacks the sheet, gets ``_error`` code 31 and is skipped, fails
    the run or is returned as a reject (``on_error``).  Returns
    ``(rows, rejects or None)``.
    """
    cells = workbook_cells(files, sheet, skip_first_row, terminate_if_empty_row)
    if rows_limit is not None:
        cells = cells.where((F.col("data_row") <= F.lit(int(rows_limit))) | F.col("problem").isNotNull())
    values, bad = [], F.lit(False)
    for letter, (name, dtype) in columns.items():
        text = F.col("cells")[letter]
        typed = text if dtype == "string" else F.when(text != "", text.try_cast(dtype))
        values.append(typed.alias(name))
        if dtype != "string":
            bad = bad | F.coalesce((text != "") & typed.isNull(), F.lit(False))
    bad_cell = F.concat(F.lit("bad cell in row "), F.col("row").cast("string"))
    err = F.when(bad | F.col("problem").isNotNull(),
                 error_struct(PARSE_ERROR, F.coalesce("problem", bad_cell), "read_excel"))
    typed_rows = cells.select("file", "sheet", *values, err.alias(ERROR_COL))
    return apply_error_policy(typed_rows, on_error)
