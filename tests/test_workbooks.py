import tracemalloc
import zipfile

from opsanalytics.sources import workbooks
from opsanalytics.sources.workbooks import append_sheets, merge_header_rows, read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def sheet(rows):
    body = []
    for r, cells in enumerate(rows, start=1):
        xs = "".join(f'<c r="{ref}{r}" t="inlineStr"><is><t>{v}</t></is></c>' if isinstance(v, str)
                     else f'<c r="{ref}{r}"><f>A1</f><v>{v}</v></c>'
                     for ref, v in cells)
        body.append(f'<row r="{r}">{xs}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>'


def write_book(path, sheets):
    with zipfile.ZipFile(path, "w") as z:
        names = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/s{i}.xml"/>'
                       for i in range(1, len(sheets) + 1))
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                   f'2006/relationships">{rels}</Relationships>')
        for i, rows in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/s{i}.xml", sheet(rows))


def test_two_header_rows_are_merged_and_sheets_appended(spark, tmp_path):
    write_book(tmp_path / "east.xlsx", {
        "Overview": [[("A", "skip me")]],
        "Jan": [[("C", "Jan")], [("A", "Id"), ("B", "Name"), ("C", "Qty"), ("D", "Value")],
                [("A", "1"), ("B", "bolt"), ("C", 3), ("D", 7.5)], [("A", "2"), ("C", 4)]],
    })
    write_book(tmp_path / "west.xlsx", {
        "Jan": [[("C", "Jan")], [("A", "Id"), ("B", "Name"), ("C", "Qty"), ("E", "Note")],
                [("A", "9"), ("B", "nut"), ("C", 1), ("E", "x")]],
    })
    (tmp_path / "~$east.xlsx").write_bytes(b"lock file")
    cells = read_workbooks(spark, str(tmp_path))
    assert {r.sheet for r in cells.collect()} == {"Jan"}
    out = append_sheets(merge_header_rows(cells))
    # West's fourth column has a group label but no field name, so the label alone names it.
    assert out.columns == ["Id", "Name", "Jan - Qty", "Jan - Value", "Jan", "Jan - Note", "file", "sheet"]
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("1", "bolt", "3", "7.5", None, None, "east.xlsx", "Jan"),
                   ("2", None, "4", None, None, None, "east.xlsx", "Jan"),
                   ("9", "nut", "1", None, None, "x", "west.xlsx", "Jan")]


def test_long_sheets_are_decoded_in_batches(spark, tmp_path):
    count = 2 * workbooks.BATCH_ROWS + 1
    write_book(tmp_path / "long.xlsx", {"Jan": [[("A", i)] for i in range(count)], "Feb": [], "Mar": [[], [("B", "x")]]})
    rows = read_workbooks(spark, str(tmp_path))
    assert sorted((r.row_no, r.cells) for r in rows.where("sheet = 'Jan'").collect()) == [(i + 1, [str(i)]) for i in range(count)]
    assert sorted((r.sheet, r.row_no, r.cells) for r in rows.where("sheet != 'Jan'").collect()) == [("Mar", 1, []), ("Mar", 2, [None, "x"])]


def test_memory_does_not_grow_with_the_rows_of_a_sheet(tmp_path):
    peaks = []
    for count in (2_000, 40_000):
        write_book(tmp_path / f"{count}.xlsx", {"Jan": [[("A", i), ("B", "same text")] for i in range(count)]})
        (_, packed, texts), = workbooks.packed_sheets((tmp_path / f"{count}.xlsx").read_bytes(), None, [])
        tracemalloc.start()
        assert sum(1 for _ in workbooks.sheet_rows(packed, texts)) == count
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]


def test_cells_without_a_header_and_repeated_headers_are_kept(spark, tmp_path):
    write_book(tmp_path / "east.xlsx", {"Jan": [
        [("C", "Jan")], [("A", "Id"), ("C", "Total"), ("D", "Total")],
        [("A", "1"), ("B", "unnamed"), ("C", 3), ("D", 4), ("F", "far right")]]})
    out = append_sheets(merge_header_rows(read_workbooks(spark, str(tmp_path))))
    assert out.first().asDict() == {
        "Id": "1", "column 2": "unnamed", "Jan - Total": "3", "Jan - Total (2)": "4", "column 5": None,
        "column 6": "far right", "file": "east.xlsx", "sheet": "Jan"}


def test_workbooks_are_decoded_once(spark, tmp_path, capsys):
    write_book(tmp_path / "east.xlsx", {"Jan": [[("A", "Jan")], [("A", "Id")], [("A", "1")]]})
    out = append_sheets(merge_header_rows(read_workbooks(spark, str(tmp_path))))
    out.explain()
    assert "MapInPandas" not in capsys.readouterr().out and out.count() == 1
