"""Sources and sinks: round trips through files written by the test itself."""

from __future__ import annotations

import zipfile

from cropsignal.operators.payloads import recorded_responses, triage
from cropsignal.sources.files import read_csv, write_csv
from cropsignal.sources.workbook import read_workbooks
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _write_xlsx(path: str, rows: list[list]) -> None:
    """A minimal workbook: shared strings for text, numbers inline."""
    strings: list[str] = []
    cells_xml = []
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, v in enumerate(row):
            ref = f"{chr(65 + j)}{i}"
            if v is None:
                continue
            if isinstance(v, str):
                if v not in strings:
                    strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells_xml.append(f'<row r="{i}">{"".join(cells)}</row>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                                      f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">'
                   + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{main}"><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')


def test_workbook_folder_scan(spark, scratch_dir):
    _write_xlsx(f"{scratch_dir}/a.xlsx", [["Region", "Year", "PathogenImpact"],
                                          ["AB1", 1995, 0.25], ["SK2", 1996, None]])
    _write_xlsx(f"{scratch_dir}/b.xlsx", [["Year", "Region", "PathogenImpact", "Extra"],
                                          [2001, "MB3", "n/a", "x"]])
    df = read_workbooks(spark, scratch_dir, {"Region": "string", "Year": "int",
                                             "PathogenImpact": "double"})
    got = sorted((r.Region, r.Year, r.PathogenImpact) for r in df.collect())
    assert got == [("AB1", 1995, 0.25), ("MB3", 2001, None), ("SK2", 1996, None)]


def test_csv_round_trip_binds_columns_by_header(spark, scratch_dir):
    base = f"{data_root()}/sf0.001"
    src = spark.read.parquet(f"{base}/province_impact.parquet")
    write_csv(src, f"{scratch_dir}/csv")
    back = read_csv(spark, f"{scratch_dir}/csv", {"year": "int", "pathogen_impact": "double"})
    assert_same_rows(spark_rows(back.select(*src.columns)), spark_rows(src), "csv")
