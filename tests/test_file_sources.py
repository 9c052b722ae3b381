"""Raw report files rendered from the landed tables read back exactly."""

import csv
import io
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape

from citycams.sources.files import read_csv_report, read_text_report, read_workbooks


def distinct_rows(spark, root, name, cols):
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet")).dropDuplicates(["source_file", "line_no"])
    return df.select(*cols).collect()


def by_file(rows):
    files = {}
    for r in rows:
        files.setdefault(r[0], []).append(r)
    return {f: sorted(v, key=lambda r: r[1]) for f, v in files.items()}


def contiguous(lines):
    return [r[1] for r in lines] == list(range(1, len(lines) + 1))


def test_text_reports_round_trip(spark, sf0001):
    files = by_file(distinct_rows(spark, sf0001, "lane_lines", ["source_file", "line_no", "line"]))
    out = tempfile.mkdtemp(prefix="raw-")
    expected = set()
    for i, (name, lines) in enumerate(sorted(files.items())):
        if not contiguous(lines):
            continue
        fname = f"report_{i}.tsv"
        with open(os.path.join(out, fname), "w", newline="") as fh:
            fh.write("\n".join(r[2] for r in lines) + "\n")
        expected |= {(fname, r[1], r[2]) for r in lines}
    got = {(os.path.basename(r.source_file), r.line_no, r.line) for r in read_text_report(spark, out).collect()}
    assert got == expected and expected


def test_csv_reports_round_trip(spark, sf0001):
    files = by_file(distinct_rows(spark, sf0001, "signal_report_lines", ["source_file", "line_no", "cells"]))
    out = tempfile.mkdtemp(prefix="raw-")
    expected = set()
    for i, (name, lines) in enumerate(sorted(files.items())):
        if not contiguous(lines) or any(c == "" for r in lines for c in r[2]):
            continue
        fname = f"report_{i}.csv"
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\n")
        for r in lines:
            writer.writerow(["" if c is None else c for c in r[2]])
        with open(os.path.join(out, fname), "w", newline="") as fh:
            fh.write(buf.getvalue())
        expected |= {(fname, r[1], tuple(r[2])) for r in lines}
    got = {(os.path.basename(r.source_file), r.line_no, tuple(r.cells)) for r in read_csv_report(spark, out).collect()}
    assert got == expected and expected


def column_letters(i):
    s = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        s = chr(65 + rem) + s
    return s


def write_xlsx(path, sheets):
    """A minimal workbook: text as shared strings (every third as inline), numbers as values."""
    shared, index = [], {}
    sheet_xml = []
    for sheet_no, (sheet_name, rows) in enumerate(sheets, start=1):
        out = []
        for row_no, cells in rows:
            cs = []
            for j, v in enumerate(cells):
                if v is None:
                    continue
                ref = f"{column_letters(j)}{row_no}"
                if v.replace(".", "", 1).isdigit():
                    cs.append(f'<c r="{ref}"><v>{v}</v></c>')
                elif (row_no + j) % 3 == 0:
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v)}</t></is></c>')
                else:
                    if v not in index:
                        index[v] = len(shared)
                        shared.append(v)
                    cs.append(f'<c r="{ref}" t="s"><v>{index[v]}</v></c>')
            out.append(f'<row r="{row_no}">{"".join(cs)}</row>')
        sheet_xml.append(
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
            + "".join(out) + "</sheetData></worksheet>"
        )
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = (
        f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
        + "".join(f'<sheet name="{escape(n)}" sheetId="{k}" r:id="rId{k}"/>' for k, (n, _) in enumerate(sheets, 1))
        + "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="rId{k}" Type="{rel}/worksheet" Target="worksheets/sheet{k}.xml"/>'
            for k in range(1, len(sheets) + 1)
        )
        + "</Relationships>"
    )
    sst = f'<sst xmlns="{main}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        for k, xml in enumerate(sheet_xml, 1):
            z.writestr(f"xl/worksheets/sheet{k}.xml", xml)


def trimmed(cells):
    cells = list(cells)
    while cells and cells[-1] is None:
        cells.pop()
    return tuple(cells)


def test_workbooks_round_trip(spark, sf0001):
    df = spark.read.parquet(os.path.join(sf0001, "workbook_rows.parquet")).dropDuplicates(["source_file", "sheet", "row_no"])
    rows = df.select("source_file", "sheet", "row_no", "cells").collect()
    books = {}
    for r in rows:
        books.setdefault(r.source_file, {}).setdefault(r.sheet, []).append((r.row_no, list(r.cells)))
    out = tempfile.mkdtemp(prefix="raw-")
    expected = set()
    for i, (name, sheets) in enumerate(sorted(books.items())[:12]):
        fname = f"book_{i}.xlsx"
        write_xlsx(os.path.join(out, fname), [(s, sorted(rs)) for s, rs in sorted(sheets.items())])
        for s, rs in sheets.items():
            expected |= {(fname, s, n, trimmed(c)) for n, c in rs}
    got = {
        (os.path.basename(r.source_file), r.sheet, r.row_no, trimmed(r.cells))
        for r in read_workbooks(spark, out).collect()
    }
    assert got == expected and expected
