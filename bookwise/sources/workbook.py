"""Read sheets of .xlsx workbooks as text rows, in parallel by file.

Files are loaded with the ``binaryFile`` source and decoded inside tasks by
``mapInPandas`` with the standard library (``zipfile`` and an incremental XML
parser), so each executor decodes its own files and rows stream out in
Arrow batches.  Cells are taken by column position from their reference
(``C7`` is the third column), so empty cells leave gaps rather than shifting
values; every value is returned as text and empty cells as NULL.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from functools import reduce
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwise.operators import ship_by_value
from bookwise.sources import storage

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_ROW, _CELL, _VALUE, _TEXT = (f"{_NS}{tag}" for tag in ("row", "c", "v", "t"))
_DIGITS = "0123456789"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    if len(el) == 1 and len(el[0]) == 1 and el[0][0].tag == _TEXT:  # one plain text, as most cells have
        return el[0][0].text or ""
    return "".join(t.text or "" for t in el.iter(_TEXT))


def sheet_paths(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels}
    out = []
    for s in wb.iter(f"{_NS}sheet"):
        t = target[s.get(f"{_REL}id")]
        path = t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t))
        out.append((s.get("name"), path))
    return out


def iter_rows(data: bytes, sheet: str | None):
    """Yield (sheet name, row number, list of cell texts) for the chosen sheet(s)."""
    z = zipfile.ZipFile(io.BytesIO(data))
    shared: list[str] = []
    places: dict[str, int] = {}  # of columns by their letters
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{_NS}si")]
    for name, path in sheet_paths(z):
        if sheet is not None and name != sheet:
            continue
        with z.open(path) as fh:
            for _, el in ET.iterparse(fh, events=("end",)):
                if el.tag != _ROW:
                    continue
                cells: dict[int, str] = {}
                for c in el.iter(_CELL):
                    kind = c.get("t")
                    if kind == "inlineStr":
                        val = _text(c)
                    else:
                        v = c.find(_VALUE)
                        if v is None or v.text is None:
                            continue
                        val = shared[int(v.text)] if kind == "s" else v.text
                    letters = c.get("r").rstrip(_DIGITS)
                    if letters not in places:
                        places[letters] = _col_index(letters)
                    cells[places[letters]] = val
                width = max(cells) + 1 if cells else 0
                yield name, int(el.get("r")), [cells.get(i) for i in range(width)]
                el.clear()


def read_sheet(spark: SparkSession, paths, sheet: str | None, columns: list[str], header: int = 1) -> DataFrame:
    """Rows of ``sheet`` (every sheet when None) from all workbooks under ``paths``.

    The first ``header`` rows of each sheet are skipped; ``columns`` name the
    cells by position; every column is text and empty cells are NULL.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    ncol = len(columns)
    schema = ", ".join([f"`{c}` string" for c in columns])

    def decode(batches):
        for pdf in batches:
            for content in pdf["content"]:
                out = []
                for _, rownum, vals in iter_rows(bytes(content), sheet):
                    if rownum <= header:
                        continue
                    vals = (vals + [None] * ncol)[:ncol]
                    out.append([v if v != "" else None for v in vals])
                    if len(out) >= 50_000:
                        yield pd.DataFrame(out, columns=columns, dtype=object)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=columns, dtype=object)

    ship_by_value(__name__)
    return files.select("content").mapInPandas(decode, schema)


def decode_workbooks(spark: SparkSession, paths) -> DataFrame:
    """All sheets of all workbooks under ``paths``, each file decoded once.

    One row per sheet row: ``sheet`` and ``cells``, a map from the header's
    names to the texts that are not empty.  The header row itself comes with its
    names as ``header`` and no cells.  Cells below an empty header are left
    out; of columns with the same name the first counts.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)

    def decode(batches):
        for pdf in batches:
            for content in pdf["content"]:
                out, current, names = [], None, []
                for sheet, _, values in iter_rows(bytes(content), None):
                    if sheet != current:
                        current, names = sheet, values
                        out.append((sheet, [n or "" for n in names], {}))
                        continue
                    cells = {}
                    for name, value in zip(names, values):
                        if name and value:
                            cells.setdefault(name, value)
                    out.append((sheet, None, cells))
                    if len(out) >= 20_000:
                        yield pd.DataFrame(out, columns=["sheet", "header", "cells"])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["sheet", "header", "cells"])

    ship_by_value(__name__)
    return files.select("content").mapInPandas(decode, "sheet string, header array<string>, cells map<string, string>")


def stage_workbooks(spark: SparkSession, paths, staging_dir: str) -> dict[str, DataFrame]:
    """Write one text table per sheet name with the rows of all workbooks, columns matched by header name.

    Workbooks may list the columns in any order, and one that lacks a column
    leaves it null.  Returns the tables by sheet name.
    """
    root = staging_dir.rstrip("/")
    decoded = spark.read.parquet(storage.write_table(decode_workbooks(spark, paths), f"{root}/decoded_workbooks"))
    named = (decoded.where("header IS NOT NULL").select("sheet", F.posexplode("header").alias("place", "name")).where("name != ''")
             .groupBy("sheet", "name").agg(F.min("place").alias("place")).orderBy("sheet", "place", "name").collect())
    columns: dict[str, list[str]] = {}
    for r in named:  # one for each column of each sheet
        columns.setdefault(r["sheet"], []).append(r["name"])
    tables = {}
    for sheet, names in columns.items():
        rows = decoded.where((F.col("sheet") == sheet) & F.col("header").isNull())
        table = rows.select(*[F.col("cells").getItem(n).alias(n) for n in names])
        tables[sheet] = spark.read.parquet(storage.write_table(table, f"{root}/{sheet}"))
    return tables


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, filled values and distinct filled values of each column of text tables."""
    profiles = []
    for name, table in tables.items():
        spark = table.sparkSession
        cells = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in table.columns])).alias("c"))
        values = cells.groupBy("c.column_name", "c.value").agg(F.count("*").alias("n"))
        filled = F.coalesce(F.col("value") != "", F.lit(False))
        counts = values.groupBy("column_name").agg(F.sum("n").alias("rows"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"),
                                                   F.count_if(filled).alias("distinct_values"))
        all_columns = spark.createDataFrame([(c,) for c in table.columns], "column_name string")
        profiles.append(all_columns.join(counts, "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "filled", "distinct_values")]))
    return reduce(DataFrame.unionByName, profiles)


def cell_text(df: DataFrame) -> DataFrame:
    """Source values as workbook cell text: integers in decimal, timestamps
    as ``yyyy-MM-dd HH:mm:ss`` UTC."""
    from bookwise.sources.staging import as_text
    renamed = as_text(df.withColumn("_keep_order", F.col("load_seq")), order="_keep_order")
    return renamed.drop("_ord")
