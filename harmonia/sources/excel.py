"""Excel workbooks (.xlsx) read in parallel, one workbook per task, as text rows.

Spark has no Excel source, so the binary-file source lists and loads the
workbooks and ``mapInPandas`` decodes each one on an executor with the
standard library (a workbook is a zip of XML parts). Shared strings, inline
strings and sparse cells are handled; every value is returned as text, an
empty cell as NULL. Only one named sheet is read.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _sheet_part(zf: zipfile.ZipFile, sheet: str) -> str | None:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rid = None
    for s in wb.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_REL_NS}}}id")
    if rid is None:
        return None
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for r in rels.iter(_PKG_REL):
        if r.get("Id") == rid:
            target = r.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return None


def workbook_rows(content: bytes, sheet: str) -> Iterator[list[str | None]]:
    """The rows of one sheet as lists of text (None for an empty cell), in sheet order."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        for _, el in ET.iterparse(zf.open("xl/sharedStrings.xml")):
            if el.tag == f"{_MAIN}si":
                shared.append(_text_of(el))
                el.clear()
    part = _sheet_part(zf, sheet)
    if part is None:
        raise ValueError(f"sheet {sheet!r} not found")
    for _, el in ET.iterparse(zf.open(part)):
        if el.tag != f"{_MAIN}row":
            continue
        cells: dict[int, str | None] = {}
        pos = 0
        for c in el.findall("m:c", _NS):
            ref = c.get("r")
            idx = _column_index(ref) if ref else pos
            pos = idx + 1
            kind = c.get("t")
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                value = _text_of(is_) if is_ is not None else None
            else:
                v = c.find("m:v", _NS)
                raw = v.text if v is not None else None
                if raw is None:
                    value = None
                elif kind == "s":
                    value = shared[int(raw)]
                elif kind == "b":
                    value = "TRUE" if raw == "1" else "FALSE"
                else:
                    value = raw
            cells[idx] = None if value == "" else value
        el.clear()
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]


def excel_scan(spark: SparkSession, folder: str, columns: list[str], sheet: str = "Sheet1",
               header: bool = True, glob: str = "*.xlsx",
               file_column: str = "workbook_file") -> DataFrame:
    """Read one sheet of every workbook in ``folder`` as text rows.

    With ``header`` the first row names the columns and values are placed by
    name into ``columns`` (a name the sheet lacks is NULL); without it cells are
    taken by position. Rows whose cells are all empty are skipped.
    """
    schema = StructType([StructField(file_column, StringType(), True)]
                        + [StructField(c, StringType(), True) for c in columns])
    books = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name"), "content"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                out: list[list[str | None]] = []
                positions = list(range(len(columns)))
                first = True
                for row in workbook_rows(bytes(content), sheet):
                    if header and first:
                        first = False
                        named = {h: i for i, h in enumerate(row) if h is not None}
                        positions = [named.get(c, -1) for c in columns]
                        continue
                    if all(v is None for v in row):
                        continue
                    out.append([name] + [row[i] if 0 <= i < len(row) else None
                                         for i in positions])
                yield pd.DataFrame(out, columns=[file_column] + columns, dtype=object)

    return books.mapInPandas(decode, schema)
