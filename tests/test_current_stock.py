"""Current stock from workbooks made up here, over several runs."""

import datetime
import io
import json
import zipfile

from sluice.plans.workbooks import stock_workbooks_to_current_stock
from sluice.session import scratch_path
from sluice.sinks.errors import read_errors

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(*rows, tab="Stock"):
    """A workbook of one tab: strings become text cells, ``=`` a formula, other values numbers."""
    def cell(letter, number, value):
        at = f'r="{letter}{number}"'
        if value == "=":
            return f"<c {at}><f>1+1</f><v>2</v></c>"
        return f'<c {at} t="inlineStr"><is><t>{value}</t></is></c>' if isinstance(value, str) else f"<c {at}><v>{value}</v></c>"

    lines = "".join(f'<row r="{n}">' + "".join(cell(x, n, v) for x, v in zip("ACD", row) if v is not None) + "</row>" for n, row in enumerate([("sku", "counted", "cost"), *rows], 1))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{LINKS}"><sheets><sheet name="{tab}" r:id="r1"/></sheets></workbook>')
        archive.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/a.xml"/></Relationships>')
        archive.writestr("xl/worksheets/a.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>')
    return out.getvalue()


def test_the_newest_file_with_an_accepted_row_wins_across_runs(spark, tmp_path):
    file = lambda name, day, content: (f"/landing/stock/{name}.xlsx", datetime.datetime(2025, 6, day), content)
    first = [file("s1/a", 3, workbook(("x", 1, 2.5), ("x", "2.0", "3"), ("y", 3.5, 1), ("z", None, "="), (None, 1, 1), (7, 1, 1), ("", None, None), (None, None, None), ("Y", "many", 1))),
             file("s1/b", 1, workbook(("x", 9, 9), ("y", 4, None))), file("s2/a", 1, workbook(("x", 5, 1e3))),
             file("s2/cut", 2, workbook(("x", 1, 1))[:200]), file("s2/draft", 2, workbook(("x", 1, 1), tab="Draft"))]
    later = [file("s1/c", 2, workbook(("x", 8, 8), ("y", 6, 6))), file("s2/b", 5, workbook(("x", 1.5, 1)))]
    base, schema = scratch_path(spark, "stock"), "path string, file_modified timestamp, content binary"
    run = lambda: sorted((r.store, r.sku, r.counted, r.unit_cost, r.path[-6]) for r in stock_workbooks_to_current_stock(spark, str(tmp_path), base).collect())
    spark.createDataFrame(first, schema).write.parquet(f"{tmp_path}/workbooks.parquet")
    s1 = [("s1", "x", 2, 3.0, "a"), ("s1", "y", 4, None, "b"), ("s1", "z", None, None, "a")]
    assert run() == [*s1, ("s2", "x", 5, 1000.0, "a")]
    rejects = [json.loads(r.input) | {"message": r.message} for r in read_errors(spark, f"{base}/errors").collect()]
    assert sorted(r["row"] for r in rejects if "row" in r) == [4, 6, 7, 10] and sum("row" not in r for r in rejects) == 2
    spark.createDataFrame(later, schema).write.mode("append").parquet(f"{tmp_path}/workbooks.parquet")
    for _ in range(2):  # nothing new the second time
        assert run() == [s1[0], ("s1", "y", 6, 6.0, "c"), s1[2], ("s2", "x", 5, 1000.0, "a")]
        assert read_errors(spark, f"{base}/errors").count() == 7
