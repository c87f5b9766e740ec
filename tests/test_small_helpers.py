"""Ordering, union and text helpers on rows made for the test."""

import io
import math
import zipfile

from bookwise.functions import percent_label, strip_quotes
from bookwise.operators import metrics
from bookwise.operators import relational as rel
from bookwise.sources import workbook


def test_order_tail_and_union(spark):
    rows = spark.createDataFrame([("a", 1), ("a", None), ("a", 3), ("b", 2)], "k string, v int")
    assert [r.v for r in rel.sort_nulls_last(rows, ["k", "v"], [True, False]).collect()] == [3, 1, None, 2]
    assert {(r.k, r.v) for r in rel.tail_per_key(rows, 1, "v", "k").collect()} == {("a", 3), ("b", 2)}
    other = spark.createDataFrame([("c", 1.5)], "k string, w double")
    joined = rel.union_all([rows, other])
    assert joined.columns == ["k", "v", "w"] and joined.count() == 5 and joined.where("w = 1.5 AND v IS NULL").count() == 1


def test_labels_and_percentage_error(spark):
    rows = spark.createDataFrame([('"Good" day', 12.345, 10.0, 5.0), (None, 12.355, 20.0, 20.0)], "t string, p double, y double, yhat double")
    found = rows.select(strip_quotes("t", "Unknown").alias("t"), percent_label("p", 1).alias("p")).collect()
    assert [r.t for r in found][1] == "Unknown" and '"' not in found[0].t and found[0].p == "12.3%"
    assert math.isclose(rows.agg(metrics.mape_epsilon()).first()[0], 25.0, rel_tol=1e-6)


def test_sheet_cells_of_all_forms_keep_their_places():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = ('<c r="A7" t="inlineStr"><is><t>plain</t></is></c><c r="C7" t="inlineStr"><is><r><t>in </t></r><r><t>parts</t></r></is></c>'
             '<c r="D7" t="inlineStr"><is><t/></is></c><c r="E7"><v>12</v></c><c r="F7"/><c r="AB7" t="s"><v>1</v></c>')
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="{rel}"><sheets><sheet name="S" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/s.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}><si><t>x</t></si><si><r><t>sha</t></r><r><t>red</t></r></si></sst>")
        z.writestr("xl/worksheets/s.xml", f'<worksheet {ns}><sheetData><row r="7">{cells}</row></sheetData></worksheet>')
    assert list(workbook.iter_rows(book.getvalue(), None)) == [("S", 7, ["plain", None, "in parts", "", "12", *[None] * 22, "shared"])]
