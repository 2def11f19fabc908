"""Scan a folder of spreadsheet workbooks (.xlsx) into one table.

Outcome reports often arrive as workbooks. Spark has no workbook format, so
the files are listed with the ``binaryFile`` source and each task decodes its
own files with ``mapInPandas``: the first sheet, first row as the header,
every cell as text. Columns are then cast by name, as for headed CSV. Files
are spread over tasks, so many workbooks load in parallel.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import typed_cell
from ..session import ship_package

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(parent: ElementTree.Element) -> str:
    """The text of a cell or shared string, with signs written as _xHHHH_ read back."""
    text = "".join(t.text or "" for t in parent.iter(f"{{{_NS['m']}}}t"))
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m[1], 16)), text)


def first_sheet_rows(content: bytes) -> list[list[str | None]]:
    """Cell text of the first sheet of one workbook, row by row."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append(_text(si))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = book.find("m:sheets/m:sheet", _NS)
        rel_id = sheet.get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS)
                      if r.get("Id") == rel_id)
        target = target.lstrip("/")
        path = target if target.startswith("xl/") else f"xl/{target}"
        data = ElementTree.fromstring(z.read(path))
    rows = []
    for row in data.findall("m:sheetData/m:row", _NS):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c)
            else:
                v = c.find("m:v", _NS)
                value = None if v is None else v.text
                if kind == "s" and value is not None:
                    value = shared[int(value)]
                elif kind == "b" and value is not None:
                    value = "TRUE" if value == "1" else "FALSE"
            # A cell without a reference stands right after the one before it.
            cells[_column_index(c.get("r")) if c.get("r") else max(cells, default=-1) + 1] = value or None
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _decode(columns: list[str], required: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                rows = first_sheet_rows(bytes(content))
                header = [h.strip() if isinstance(h, str) else h for h in rows[0]] if rows else []
                if lacking := [name for name in required if name not in header]:
                    raise ValueError(f"{path} lacks {', '.join(lacking)}")
                where = {name: header.index(name) for name in columns if name in header}
                for r in rows[1:]:
                    out.append([path] + [r[where[c]] if c in where and where[c] < len(r) else None
                                         for c in columns])
            yield pd.DataFrame(out, columns=["source_file", *columns])
    return run


def read_workbooks(spark: SparkSession, folder: str, types: Mapping[str, str],
                   pattern: str = "*.xlsx", required: Sequence[str] = ()) -> DataFrame:
    """Rows of the first sheet of every workbook in ``folder``, typed by column name.

    ``types`` maps header names to Spark types; cells that do not convert are
    NULL, and so are empty ones. A ``source_file`` column tells which workbook each row came from. A
    workbook without one of the ``required`` columns stops the run with an error that names both.
    """
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .load(folder).select("path", "content"))
    columns = list(types)
    schema = "source_file string, " + ", ".join(f"`{c}` string" for c in columns)
    text = files.mapInPandas(_decode(columns, required), schema)
    return text.select("source_file", *[typed_cell(f"`{c}`", t).alias(c)
                                        for c, t in types.items()])
