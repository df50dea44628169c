"""Spreadsheet (ECMA-376, ``.xlsx``) parts written and read as streams.

A workbook is a zip of XML parts.  The writer streams one sheet part at a
time and never holds a sheet in memory; text goes in inline strings, so a
cell can never be read as a formula.  The reader streams sheet XML with
``iterparse`` and understands what other producers write: shared strings,
sparse cells, cached formula values and the 1904 date system.
"""

from __future__ import annotations

import datetime as dt
import re
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import IO
from xml.etree.ElementTree import iterparse
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Format limits of a worksheet.
MAX_ROWS = 1_048_576
MAX_COLS = 16_384
MAX_CELL_CHARS = 32_767
MAX_SHEET_NAME = 31
# Dates before this day are written as ISO text: day serials of the 1900
# date system count a day 1900-02-29 that never existed.
FIRST_SERIAL_DATE = dt.date(1900, 3, 1)
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)

# Built-in number format ids, and the first id free for custom formats.
BUILTIN_FORMATS = {"General": 0, "0": 1, "0.00": 2, "@": 49}
FIRST_CUSTOM_FORMAT = 164
# Number formats every workbook declares, in style-index order, so cells
# rendered ahead of the writer can name their style by position.
NUMBER_FORMATS = (["General", "0"] + ["0." + "0" * s for s in range(1, 19)]
                  + ["yyyy-mm-dd", "yyyy-mm-dd hh:mm:ss.000", "@"])
# Stands for the row number inside pre-rendered cell references; a control
# character, so it never survives text escaping.
ROW_PLACEHOLDER = "\x01"

_BAD_XML_CHARS = re.compile("[\x00-\x08\x0b-\x1f\ufffe\uffff]")
_ESCAPED_RUN = re.compile("_(?=x[0-9A-Fa-f]{4}_)")
_UNESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
_SHEET_NAME_BAD = re.compile(r"[\[\]:*?/\\]")


class WorkbookError(ValueError):
    """A workbook cannot be written or read as asked."""


def column_letters(index: int) -> str:
    """0 -> A, 25 -> Z, 26 -> AA."""
    out = ""
    n = index + 1
    while n:
        n, r = divmod(n - 1, 26)
        out = chr(65 + r) + out
    return out


def column_index(ref: str) -> int:
    """Column index of a cell reference such as ``BC12``."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + ord(ch) - 64
        elif "a" <= ch <= "z":
            n = n * 26 + ord(ch) - 96
        else:
            break
    return n - 1


def encode_text(s: str) -> str:
    """XML text of a cell string, with characters XML cannot carry as ``_xHHHH_``."""
    s = _ESCAPED_RUN.sub("_x005F_", s)
    s = _BAD_XML_CHARS.sub(lambda m: f"_x{ord(m.group(0)):04X}_", s)
    return escape(s)


def decode_text(s: str) -> str:
    return _UNESCAPE.sub(lambda m: chr(int(m.group(1), 16)), s)


def safe_sheet_name(name: str | None, taken: set[str]) -> str:
    """A sheet name within the format's rules, unique (case-insensitively) in its book."""
    base = _SHEET_NAME_BAD.sub("_", name or "").strip("'") or "Sheet"
    base = base[:MAX_SHEET_NAME]
    cand, i = base, 1
    while cand.lower() in taken:
        i += 1
        suffix = f"~{i}"
        cand = base[:MAX_SHEET_NAME - len(suffix)] + suffix
    taken.add(cand.lower())
    return cand


def date_serial(d: dt.date) -> int:
    return (dt.datetime(d.year, d.month, d.day) - EPOCH_1900).days


def timestamp_serial(t: dt.datetime) -> str:
    """Fractional day serial of a wall-clock time, to the millisecond."""
    delta = t.replace(tzinfo=None) - EPOCH_1900
    ms = delta.days * 86_400_000 + delta.seconds * 1000 + delta.microseconds // 1000
    return repr(ms / 86_400_000)


class StyleTable:
    """Cell styles (number formats) in order of first use."""

    def __init__(self) -> None:
        self.formats: list[str] = list(NUMBER_FORMATS)
        self.index: dict[str, int] = {f: i for i, f in enumerate(NUMBER_FORMATS)}

    def style(self, fmt: str | None) -> int:
        if not fmt:
            return 0
        if fmt not in self.index:
            self.index[fmt] = len(self.formats)
            self.formats.append(fmt)
        return self.index[fmt]

    def xml(self) -> str:
        custom, ids = [], []
        next_id = FIRST_CUSTOM_FORMAT
        for f in self.formats:
            if f in BUILTIN_FORMATS:
                ids.append(BUILTIN_FORMATS[f])
            else:
                custom.append(f'<numFmt numFmtId="{next_id}" formatCode="{escape(f, {chr(34): "&quot;"})}"/>')
                ids.append(next_id)
                next_id += 1
        xfs = "".join(
            f'<xf numFmtId="{i}" fontId="0" fillId="0" borderId="0" xfId="0"'
            f'{" applyNumberFormat=" + chr(34) + "1" + chr(34) if i else ""}/>' for i in ids)
        nf = f'<numFmts count="{len(custom)}">{"".join(custom)}</numFmts>' if custom else ""
        return (f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<styleSheet xmlns="{MAIN_NS}">'
                f'{nf}<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
                '<fills count="2"><fill><patternFill patternType="none"/></fill>'
                '<fill><patternFill patternType="gray125"/></fill></fills>'
                '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
                '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
                f'<cellXfs count="{len(ids)}">{xfs}</cellXfs>'
                '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
                '</styleSheet>')


def cell_xml(ref: str, cell, styles: StyleTable) -> str:
    """XML of one cell from a report cell ``(kind, value, format)``; empty for null.

    Kinds: ``s`` text, ``n`` number, ``b`` boolean, ``d`` date (ISO),
    ``t`` timestamp (ISO).  Text longer than a cell may hold is an error,
    never cut short.
    """
    if cell is None:
        return ""
    kind, value, fmt = cell["kind"], cell["value"], cell["format"]
    if value is None:
        return ""
    if kind == "n":
        return f'<c r="{ref}" s="{styles.style(fmt)}"><v>{value}</v></c>'
    if kind == "b":
        v = "1" if value in ("1", "true", "True") else "0"
        return f'<c r="{ref}" t="b"><v>{v}</v></c>'
    if kind == "d":
        d = dt.date.fromisoformat(value[:10])
        if d >= FIRST_SERIAL_DATE:
            return f'<c r="{ref}" s="{styles.style(fmt or "yyyy-mm-dd")}"><v>{date_serial(d)}</v></c>'
        kind = "s"
    elif kind == "t":
        t = dt.datetime.fromisoformat(value)
        if t.date() >= FIRST_SERIAL_DATE:
            fmt = fmt or "yyyy-mm-dd hh:mm:ss.000"
            return f'<c r="{ref}" s="{styles.style(fmt)}"><v>{timestamp_serial(t)}</v></c>'
        kind = "s"
    if len(value) > MAX_CELL_CHARS:
        raise WorkbookError(f"cell {ref} holds {len(value)} characters; a cell holds at most "
                            f"{MAX_CELL_CHARS}")
    return (f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{encode_text(value)}</t>'
            f'</is></c>')


SHEET_HEAD = (f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
              f'<worksheet xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheetData>')
SHEET_TAIL = "</sheetData></worksheet>"


class WorkbookWriter:
    """Stream sheets into one ``.xlsx`` file; sheets are written one after another."""

    def __init__(self, path: str | IO[bytes]) -> None:
        self.path = path
        self.zip = zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED, allowZip64=True)
        self.styles = StyleTable()
        self.sheets: list[str] = []
        self._names: set[str] = set()
        self._out = None
        self._buf: list[str] = []
        self._size = 0

    def start_sheet(self, name: str | None) -> None:
        self._close_sheet()
        self.sheets.append(safe_sheet_name(name, self._names))
        part = f"xl/worksheets/sheet{len(self.sheets)}.xml"
        self._out = self.zip.open(part, "w", force_zip64=True)
        self._emit(SHEET_HEAD)

    def add_row(self, row_number: int, cells: Iterable) -> None:
        """Row ``row_number`` (1-based) from a sequence of report cells."""
        if self._out is None:
            self.start_sheet(None)
        if row_number > MAX_ROWS:
            raise WorkbookError(f"row {row_number} is past the sheet limit of {MAX_ROWS}")
        parts = [f'<row r="{row_number}">']
        for i, cell in enumerate(cells):
            if i >= MAX_COLS:
                raise WorkbookError(f"more than {MAX_COLS} columns in a sheet")
            parts.append(cell_xml(f"{column_letters(i)}{row_number}", cell, self.styles))
        parts.append("</row>")
        self._emit("".join(parts))

    def add_row_xml(self, row_number: int, cells_xml: str) -> None:
        """Row ``row_number`` from cells rendered ahead, with ``ROW_PLACEHOLDER``
        standing for the row number in their references."""
        if self._out is None:
            self.start_sheet(None)
        if row_number > MAX_ROWS:
            raise WorkbookError(f"row {row_number} is past the sheet limit of {MAX_ROWS}")
        n = str(row_number)
        self._emit(f'<row r="{n}">{cells_xml.replace(ROW_PLACEHOLDER, n)}</row>')

    def _emit(self, s: str) -> None:
        self._buf.append(s)
        self._size += len(s)
        if self._size > 1 << 20:
            self._flush()

    def _flush(self) -> None:
        if self._buf and self._out is not None:
            self._out.write("".join(self._buf).encode("utf-8"))
        self._buf, self._size = [], 0

    def _close_sheet(self) -> None:
        if self._out is not None:
            self._emit(SHEET_TAIL)
            self._flush()
            self._out.close()
            self._out = None

    def close(self) -> None:
        if not self.sheets:
            self.start_sheet(None)
        self._close_sheet()
        n = len(self.sheets)
        z = self.zip
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   + "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
                             for i in range(1, n + 1))
                   + '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
                   '</Types>')
        z.writestr("_rels/.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
                   '</Relationships>')
        sheets = "".join(f'<sheet name="{escape(s, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, s in enumerate(self.sheets, 1))
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
                   f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{sheets}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i}.xml"/>'
                       for i in range(1, n + 1))
        rels += (f'<Relationship Id="rId{n + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">{rels}</Relationships>')
        z.writestr("xl/styles.xml", self.styles.xml())
        z.close()


# ---------------------------------------------------------------- reading

def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target[1:]
    parts = (base + "/" + target).split("/")
    out: list[str] = []
    for p in parts:
        if p == "..":
            if out:
                out.pop()
        elif p and p != ".":
            out.append(p)
    return "/".join(out)


class WorkbookReader:
    """Cells of a workbook's sheets, streamed row by row."""

    def __init__(self, path: str | IO[bytes]) -> None:
        self.path = path
        self.zip = zipfile.ZipFile(path)
        names = set(self.zip.namelist())
        wb_ns = {"m": MAIN_NS, "r": REL_NS}
        from xml.etree import ElementTree as ET
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = wb.find("m:workbookPr", wb_ns)
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels")):
                rels[rel.get("Id")] = _resolve("xl", rel.get("Target"))
        self.sheet_parts = {}
        for s in wb.iterfind("m:sheets/m:sheet", wb_ns):
            self.sheet_parts[s.get("name")] = rels.get(s.get(f"{{{REL_NS}}}id"))
        self.shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            self.shared = self._shared_strings()

    def _shared_strings(self) -> list[str]:
        out = []
        with self.zip.open("xl/sharedStrings.xml") as f:
            for _, el in iterparse(f, events=("end",)):
                if el.tag == _q("si"):
                    out.append(decode_text("".join(t.text or "" for t in el.iter(_q("t")))))
                    el.clear()
        return out

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, tuple[str, str]]]]:
        """``(row number, {column index: (type, text)})`` for each stored row.

        Types: ``s`` text, ``n`` number, ``b`` boolean, ``e`` error.
        """
        part = self.sheet_parts.get(sheet)
        if part is None:
            raise WorkbookError(f"{self.path}: no sheet named {sheet!r}")
        row_no = 0
        with self.zip.open(part) as f:
            cells: dict[int, tuple[str, str]] = {}
            col = -1
            for ev, el in iterparse(f, events=("start", "end")):
                tag = el.tag
                if ev == "start":
                    if tag == _q("row"):
                        r = el.get("r")
                        row_no = int(r) if r else row_no + 1
                        cells, col = {}, -1
                    continue
                if tag == _q("c"):
                    ref = el.get("r")
                    col = column_index(ref) if ref else col + 1
                    t = el.get("t", "n")
                    if t == "inlineStr":
                        is_ = el.find(_q("is"))
                        text = "".join(x.text or "" for x in is_.iter(_q("t"))) if is_ is not None else ""
                        cells[col] = ("s", decode_text(text))
                    else:
                        v = el.find(_q("v"))
                        if v is not None and v.text is not None:
                            if t == "s":
                                cells[col] = ("s", self.shared[int(v.text)])
                            elif t == "str":
                                cells[col] = ("s", decode_text(v.text))
                            elif t in ("b", "e"):
                                cells[col] = (t, v.text)
                            else:
                                cells[col] = ("n", v.text)
                    el.clear()
                elif tag == _q("row"):
                    yield row_no, cells
                    el.clear()

    def close(self) -> None:
        self.zip.close()


def convert(cell: tuple[str, str] | None, kind: str, scale: int, date1904: bool):
    """Python value of a raw cell for a Spark type family.

    ``kind`` is one of string, long, int, double, decimal, boolean, date,
    timestamp, timestamp_ntz.  Error cells and empty cells give None.
    """
    if cell is None:
        return None
    t, text = cell
    if t == "e":
        return None
    if kind == "string":
        if t == "b":
            return "TRUE" if text == "1" else "FALSE"
        return text
    if kind in ("long", "int"):
        return int(Decimal(text.strip()))
    if kind == "double":
        return float(text)
    if kind == "decimal":
        return Decimal(text.strip()).quantize(Decimal(1).scaleb(-scale))
    if kind == "boolean":
        if t == "b" or t == "n":
            return text.strip() not in ("0", "")
        return text.strip().lower() in ("true", "1", "yes")
    epoch = EPOCH_1904 if date1904 else EPOCH_1900
    if kind == "date":
        if t == "n":
            return (epoch + dt.timedelta(days=float(text))).date()
        return dt.date.fromisoformat(text.strip()[:10])
    if kind in ("timestamp", "timestamp_ntz"):
        if t == "n":
            ms = round(float(text) * 86_400_000)
            value = epoch + dt.timedelta(milliseconds=ms)
        else:
            value = dt.datetime.fromisoformat(text.strip())
        if kind == "timestamp":
            return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value
        return value.replace(tzinfo=None)
    raise WorkbookError(f"cannot read cells as {kind}")
