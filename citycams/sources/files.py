"""Readers for raw landed report files, producing the landed line tables.

The jobs read landed tables whose rows are report lines (or worksheet rows)
with their file and position.  These readers build those tables from the
raw exports: text reports (one row per line), CSV reports (one row per line,
cells split with CSV quoting), and ``.xlsx`` workbooks (one row per
worksheet row).  Each file is one unit of work, so any number of files is
read in parallel.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A comma outside double quotes: a field separator in a CSV line.
CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def read_text_report(spark: SparkSession, path: str) -> DataFrame:
    """Text reports as (source_file, line_no, line); line numbers from 1.

    Each file is read whole and split into lines, so numbering never depends
    on how a file would be split across tasks.  A trailing line break adds no
    line.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value")
    )
    body = F.regexp_replace("value", r"\r?\n$", "")
    lines = files.select("source_file", F.posexplode(F.split(body, r"\r?\n", -1)).alias("pos", "line"))
    return lines.select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def split_csv(line: str | Column) -> Column:
    """Cells of one CSV line as array<string>.

    Quotes around a cell are removed and doubled quotes unescaped; an empty
    unquoted cell is null.  Records must not contain line breaks.
    """
    col = F.col(line) if isinstance(line, str) else line

    def unquote(c: Column) -> Column:
        quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
        inner = F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))
        return F.when(c == "", F.lit(None).cast("string")).when(quoted, inner).otherwise(c)

    return F.transform(F.split(col, CSV_SEPARATOR, -1), unquote)


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """CSV reports as (source_file, line_no, cells); line 1 is the header."""
    lines = read_text_report(spark, path).where(F.col("line") != "")
    return lines.select("source_file", "line_no", split_csv("line").alias("cells"))


# ------------------------------------------------------------- workbooks
WORKBOOK_SCHEMA = "source_file string, sheet string, row_no int, cells array<string>"
_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_rows(name: str, content: bytes) -> Iterator[tuple[str, str, int, list]]:
    """Rows of every sheet of one ``.xlsx`` file: (file, sheet, row_no, cells).

    Shared and inline strings are resolved; empty cells are None; numbers and
    dates keep their stored text (dates as serial numbers).
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.findall("m:sheets/m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            part = target if target.startswith("xl/") else f"xl/{target}"
            data = ET.fromstring(z.read(part))
            for row in data.findall("m:sheetData/m:row", _NS):
                values: dict[int, str | None] = {}
                for c in row.findall("m:c", _NS):
                    ref = _CELL_REF.match(c.get("r", ""))
                    col = _column_index(ref.group(1)) if ref else len(values)
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "s" and v is not None:
                        values[col] = shared[int(v.text)]
                    elif kind == "inlineStr":
                        is_node = c.find("m:is", _NS)
                        values[col] = _text(is_node) if is_node is not None else None
                    elif v is not None:
                        values[col] = v.text
                width = max(values) + 1 if values else 0
                cells = [values.get(i) for i in range(width)]
                yield name, sheet.get("name"), int(row.get("r")), cells


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"source_file": [], "sheet": [], "row_no": [], "cells": []}
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            for name, sheet, row_no, cells in workbook_rows(path, content):
                out["source_file"].append(name)
                out["sheet"].append(sheet)
                out["row_no"].append(row_no)
                out["cells"].append(cells)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [("source_file", pa.string()), ("sheet", pa.string()), ("row_no", pa.int32()),
                 ("cells", pa.list_(pa.string()))]
            ),
        )


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """``.xlsx`` workbooks as worksheet rows of text cells.

    The files are read as binary and decoded inside the tasks (one workbook
    per row, Arrow batches in and out); no workbook passes through the driver.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInArrow(_decode_batches, WORKBOOK_SCHEMA)
