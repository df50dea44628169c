"""Workbook files made from report rows, and rows read from workbook files, inside Spark tasks.

Both directions handle files as bytes in a column, so Spark alone reads and
writes the storage and any store it reaches will do.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.types import (
    BooleanType, ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType,
    ShortType, StringType, StructType, TimestampNTZType, TimestampType,
)

from ledgerloom.sinks.ooxml import WorkbookError, WorkbookReader, WorkbookWriter, convert

#: What ``assemble_books`` returns: ``file`` is a file name, or ``ENTRIES`` for a line of the manifest.
BOOK_FILES = "file string, content binary"
ENTRIES = "manifest"
ROWS_PER_BATCH = 10_000
_UNSAFE = re.compile(r"[^A-Za-z0-9._@+-]+")


def book_file_name(book: str | None, part: int) -> str:
    """File name of a book part, safe whatever the book name holds.

    Unsafe characters become ``_``; a short hash of the exact name keeps
    names that clean up alike apart.
    """
    raw = "" if book is None else str(book)
    clean = _UNSAFE.sub("_", raw).strip("._")[:80] or "book"
    digest = hashlib.sha1(raw.encode("utf-8")).hexdigest()[:10]
    return f"{clean}-{digest}-part{int(part):04d}.xlsx"


class _Book:
    """One workbook part, built in memory in its compressed form."""

    def __init__(self, book: str | None, part: int):
        self.book, self.part = book, part
        self.bytes = io.BytesIO()
        self.writer = WorkbookWriter(self.bytes)
        # Spark's text files end in a line break.  It becomes the archive's comment.
        self.writer.zip.comment = b"\n"
        self.sheet_no = None
        self.sheet_row = self.n_rows = 0

    def add(self, sheet_no: int, sheet: str | None, row_no: int, xml: str | None) -> None:
        if sheet_no != self.sheet_no:
            self.sheet_no, self.sheet_row = sheet_no, 0
            self.writer.start_sheet(sheet)
        self.sheet_row += 1
        self.writer.add_row_xml(self.sheet_row, xml or "")
        self.n_rows += row_no > 0

    def files(self) -> pa.RecordBatch:
        """The workbook without its last byte, and its line of the manifest."""
        self.writer.close()
        name = book_file_name(self.book, self.part)
        entry = json.dumps({"book": self.book, "part": self.part, "n_rows": self.n_rows, "path": name})
        content = [self.bytes.getvalue()[:-1], entry.encode("utf-8")]
        return pa.RecordBatch.from_arrays([pa.array([name, ENTRIES]), pa.array(content, pa.binary())], ["file", "content"])


def assemble_books(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rendered report rows, sorted by book, part, sheet and row, as ``BOOK_FILES``."""
    current = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("book", "part", "sheet_no", "sheet", "row_no", "xml")]
        for book, part, *row in zip(*columns):
            if current is None or (book, part) != (current.book, current.part):
                if current is not None:
                    yield current.files()
                current = _Book(book, part)
            current.add(*row)
    if current is not None:
        yield current.files()


def _kind(dtype) -> tuple[str, int]:
    if isinstance(dtype, StringType):
        return "string", 0
    if isinstance(dtype, (LongType,)):
        return "long", 0
    if isinstance(dtype, (IntegerType, ShortType, ByteType)):
        return "int", 0
    if isinstance(dtype, (DoubleType, FloatType)):
        return "double", 0
    if isinstance(dtype, DecimalType):
        return "decimal", dtype.scale
    if isinstance(dtype, BooleanType):
        return "boolean", 0
    if isinstance(dtype, DateType):
        return "date", 0
    if isinstance(dtype, TimestampNTZType):
        return "timestamp_ntz", 0
    if isinstance(dtype, TimestampType):
        return "timestamp", 0
    raise WorkbookError(f"cannot read workbook cells as {dtype.simpleString()}")


class SheetRows:
    """Rows of one sheet of each workbook, converted to a declared schema.

    ``sheet`` None takes the first sheet.  With ``header``, columns are found
    by name, else by position.  ``file_column`` receives the file's name.
    """

    def __init__(self, schema: StructType, arrow: pa.Schema, sheet: str | None, header: bool, file_column: str | None):
        self.arrow, self.sheet, self.header, self.file_column = arrow, sheet, header, file_column
        self.names = schema.names
        self.kinds = {f.name: _kind(f.dataType) for f in schema.fields if f.name != file_column}

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for row in self.rows(path.as_py().rpartition("/")[2], content.as_py()):
                    rows.append(row)
                    if len(rows) == ROWS_PER_BATCH:
                        yield self.batch(rows)
                        rows = []
                if rows:
                    yield self.batch(rows)

    def batch(self, rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), self.arrow)], schema=self.arrow)

    def rows(self, file: str, content: bytes) -> Iterator[tuple]:
        book = WorkbookReader(io.BytesIO(content))
        sheet = self.sheet or next(iter(book.sheet_parts), None)
        if sheet not in book.sheet_parts:
            raise WorkbookError(f"workbook {file} has no sheet named {sheet!r}")
        positions = None if self.header else {name: i for i, name in enumerate(self.kinds)}
        for row_no, cells in book.rows(sheet):
            if positions is None:
                positions = {text: i for i, (kind, text) in cells.items() if kind == "s"}
                if missing := [name for name in self.kinds if name not in positions]:
                    raise WorkbookError(f"{file}: the header has no column {', '.join(missing)}")
            elif cells:
                yield tuple(file if name == self.file_column else self.value(file, row_no, name, cells.get(positions[name]), book.date1904)
                            for name in self.names)

    def value(self, file: str, row_no: int, name: str, cell: tuple[str, str] | None, date1904: bool):
        try:
            return convert(cell, *self.kinds[name], date1904)
        except (ValueError, ArithmeticError) as e:
            raise WorkbookError(f"{file}: row {row_no}, column {name}: {e}") from e
