"""Reports as rows of cells, and their delivery as workbooks.

Sheets have different columns, yet a whole workbook must reach one writer
task.  ``build_report`` gives every sheet row one common shape::

    book string, part int, sheet_no int, sheet string, row_no bigint,
    cells array<struct<kind string, value string, format string>>

Row 0 of each (book, part, sheet) is the header.  Data rows are numbered
per book and sheet with ``number_rows`` (no group is gathered in one task)
and split into parts of at most ``max_rows`` rows, the sheet limit.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.windows import number_rows
from ledgerloom.session import ship_package, work_dir
from ledgerloom.sinks.ooxml import MAX_COLS, MAX_ROWS
from ledgerloom.sinks.render import render_cells
from ledgerloom.sinks.workbook_files import BOOK_FILES, ENTRIES, SheetRows, assemble_books
from ledgerloom.storage import delete_folder, files_below, join, replace_file

MAX_DATA_ROWS = MAX_ROWS - 1
CELL = "struct<kind:string,value:string,format:string>"
REPORT_SCHEMA = (f"book string, part int, sheet_no int, sheet string, row_no bigint, "
                 f"cells array<{CELL}>")
MANIFEST = "manifest.jsonl"
MANIFEST_SCHEMA = "book string, part int, n_rows bigint, path string"


@dataclass
class Sheet:
    """One sheet of a report.

    ``name`` is a fixed sheet name or a column whose values name sheets
    (one sheet per value).  ``order_by`` must order rows completely.
    ``columns`` picks and orders the columns shown; ``formats`` overrides
    number formats per column.
    """
    name: str | Column
    df: DataFrame
    order_by: Sequence
    columns: Sequence[str] | None = None
    formats: dict = field(default_factory=dict)


def cell(c: Column, dtype: T.DataType, fmt: str | None = None) -> Column:
    """A typed report cell of a column value; null stays a null cell.

    Integers and decimals of more than 15 digits, NaN and infinities are
    written as text, since a spreadsheet number would not keep them.
    """
    def mk(kind, value, f):
        return F.struct(kind.alias("kind"), value.alias("value"), F.lit(f).cast("string").alias("format"))

    s = c.cast("string")
    if isinstance(dtype, T.StringType):
        out = mk(F.lit("s"), c, fmt)
    elif isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        out = mk(F.when(F.abs(c) >= 10 ** 15, F.lit("s")).otherwise(F.lit("n")), s, fmt or "0")
    elif isinstance(dtype, T.DecimalType):
        digits = F.length(F.regexp_replace(s, "[^0-9]", ""))
        default = "0" if dtype.scale == 0 else "0." + "0" * dtype.scale
        out = mk(F.when(digits > 15, F.lit("s")).otherwise(F.lit("n")), s, fmt or default)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        bad = F.isnan(c) | (F.abs(c) == float("inf"))
        out = mk(F.when(bad, F.lit("s")).otherwise(F.lit("n")), s, fmt)
    elif isinstance(dtype, T.BooleanType):
        out = mk(F.lit("b"), F.when(c, F.lit("1")).otherwise(F.lit("0")), fmt)
    elif isinstance(dtype, T.DateType):
        out = mk(F.lit("d"), F.date_format(c, "yyyy-MM-dd"), fmt or "yyyy-mm-dd")
    elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        out = mk(F.lit("t"), F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                 fmt or "yyyy-mm-dd hh:mm:ss.000")
    elif isinstance(dtype, T.BinaryType):
        out = mk(F.lit("s"), F.base64(c), fmt)
    elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        out = mk(F.lit("s"), F.to_json(c), fmt)
    else:
        out = mk(F.lit("s"), s, fmt)
    return F.when(c.isNotNull(), out)


def _sheet_rows(sheet: Sheet, sheet_no: int, book: Column, books: DataFrame | None,
                max_rows: int) -> DataFrame:
    df = sheet.df
    cols = list(sheet.columns or [c for c in df.columns])
    if len(cols) > MAX_COLS:
        raise ValueError(f"a sheet holds at most {MAX_COLS} columns, not {len(cols)}")
    schema = {f.name: f.dataType for f in df.schema.fields}
    name_col = F.lit(sheet.name) if isinstance(sheet.name, str) else sheet.name
    base = df.select(book.cast("string").alias("book"), name_col.cast("string").alias("sheet"),
                     F.array(*[cell(F.col(c), schema[c], sheet.formats.get(c)) for c in cols])
                     .alias("cells"), *[F.col(c).alias(f"_o_{c}") for c in df.columns])
    order = [_reorder(o, df.columns) for o in sheet.order_by]
    numbered = number_rows(base, ["book", "sheet"], order, name="row_no")
    data = numbered.select("book", "sheet", "row_no", "cells",
                           ((F.col("row_no") - 1) / max_rows).cast("int").alias("_p"))
    data = data.select("book", (F.col("_p") + 1).alias("part"), "sheet", "row_no", "cells")
    # Header rows: one per (book, sheet, part); books without rows keep one part.
    counts = data.groupBy("book", "sheet").agg(F.max("row_no").alias("_n"))
    if books is not None and isinstance(sheet.name, str):
        counts = (books.select(F.col("book").cast("string"))
                  .withColumn("sheet", F.lit(sheet.name))
                  .join(counts, ["book", "sheet"], "left"))
    n_parts = F.greatest(F.lit(1), F.ceil(F.coalesce(F.col("_n"), F.lit(0)) / max_rows))
    header_cells = F.array(*[F.struct(F.lit("s").alias("kind"), F.lit(c).alias("value"),
                                      F.lit(None).cast("string").alias("format")) for c in cols])
    headers = counts.select("book", F.explode(F.sequence(F.lit(1), n_parts.cast("int"))).alias("part"),
                            "sheet", F.lit(0).cast("long").alias("row_no"), header_cells.alias("cells"))
    rows = data.unionByName(headers)
    return rows.withColumn("sheet_no", F.lit(sheet_no))


def _reorder(o, columns):
    """Sort column of a sheet order entry: a name, or a ``(name, "desc")`` pair."""
    name, direction = (o, "asc") if isinstance(o, str) else o
    if name not in columns:
        raise ValueError(f"sheet order column {name!r} is not in the sheet")
    c = F.col(f"_o_{name}")
    return c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last()


def build_report(sheets: Sequence[Sheet], book: str | Column = "report",
                 books: DataFrame | None = None, max_rows: int = MAX_DATA_ROWS) -> DataFrame:
    """Assemble sheets into report rows (see the module docstring).

    ``book`` is a fixed book name or a column of every sheet's frame that
    routes rows to books.  ``books`` lists every book (column ``book``) so
    that books without rows still get a workbook with headers.
    """
    if max_rows < 1 or max_rows > MAX_DATA_ROWS:
        raise ValueError(f"max_rows must be between 1 and {MAX_DATA_ROWS}")
    book_col = F.lit(book) if isinstance(book, str) else book
    out = reduce(DataFrame.unionByName, [_sheet_rows(s, i + 1, book_col, books, max_rows)
                                         for i, s in enumerate(sheets)])
    if not all(isinstance(s.name, str) for s in sheets):
        # Sheets named by a column: number all sheets in order, however many there are.
        order = F.dense_rank().over(Window.orderBy("sheet_no", "sheet"))
        numbers = out.select("sheet_no", "sheet").distinct().withColumn("_no", order)
        numbers = numbers.withColumnsRenamed({"sheet_no": "_group", "sheet": "_name"})
        same = (F.col("sheet_no") == F.col("_group")) & F.col("sheet").eqNullSafe(F.col("_name"))
        out = out.join(numbers, same).withColumn("sheet_no", F.col("_no"))
    return out.select("book", F.col("part").cast("int").alias("part"),
                      F.col("sheet_no").cast("int").alias("sheet_no"), "sheet",
                      F.col("row_no").cast("long").alias("row_no"), "cells")


def write_xlsx(report: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write report rows as one workbook per (book, part) under ``path``.

    Rows are spread over all tasks and their cells rendered to sheet XML by
    Spark expressions; rows are then hash-partitioned by (book, part) so
    each file is made by one task, and sorted by sheet and row inside each
    partition.  A task holds one compressed workbook at a time.

    Spark writes the files, so ``path`` may be on any store it reaches.  They
    go to a folder of this run first and are moved into place once all are
    there; a rerun for the same books replaces their files.  Returns the
    manifest, which is written last: one row per file with its data-row
    count and path.
    """
    spark = report.sparkSession
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Rows numbered per sheet arrive one sheet to a task; spread them over
    # all tasks so that rendering, the bulk of the work, runs in parallel.
    rendered = report.repartition(n).select("book", "part", "sheet_no", "sheet", "row_no",
                                            render_cells(F.col("cells")).alias("xml"))
    placed = (rendered.repartition(n, "book", "part")
              .sortWithinPartitions("book", "part", "sheet_no", "row_no"))
    staging = join(path, f"_staging-{uuid.uuid4().hex[:12]}")
    try:
        # The text format writes the bytes of a string as they are.
        (placed.mapInArrow(assemble_books, BOOK_FILES).select("file", F.col("content").cast("string"))
         .write.partitionBy("file").option("compression", "none").text(join(staging, "files")))
        staged = {f.split("/")[-2].removeprefix("file="): f for f in files_below(spark, join(staging, "files")) if "/file=" in f}
        if staged.pop(ENTRIES, None):
            entries = spark.read.schema(MANIFEST_SCHEMA).json(join(staging, "files", f"file={ENTRIES}"))
        else:
            entries = spark.createDataFrame([], MANIFEST_SCHEMA)
        (entries.withColumn("path", F.concat(F.lit(join(path, "")), "path")).repartition(1).sortWithinPartitions("book", "part")
         .write.option("compression", "none").json(join(staging, "manifest")))
        for name, file in staged.items():
            replace_file(spark, file, join(path, name))
        manifest, = (f for f in files_below(spark, join(staging, "manifest")) if f.endswith(".json"))
        replace_file(spark, manifest, join(path, MANIFEST))
    finally:
        delete_folder(spark, staging)
    return spark.read.schema(MANIFEST_SCHEMA).json(join(path, MANIFEST))


def deliver(spark: SparkSession, sheets: Sequence[Sheet], name: str, path: str | None = None,
            **kw) -> DataFrame:
    """Build and write a one-book report; returns its manifest."""
    target = path or work_dir(spark, name)
    return write_xlsx(build_report(sheets, book=name, **kw), target)


def burst_xlsx(sheets: Sequence[Sheet], by: str, path: str, books: DataFrame | None = None,
               max_rows: int = MAX_DATA_ROWS) -> DataFrame:
    """One workbook per value of column ``by`` (split into parts), written in parallel."""
    report = build_report(sheets, book=F.col(by), books=books, max_rows=max_rows)
    return write_xlsx(report, path)


def read_delivered(manifest: DataFrame, schema: str | T.StructType, sheet: str | None = None) -> DataFrame:
    """Rows of every workbook that a delivery's manifest lists, all parts included."""
    paths = [r.path for r in manifest.select("path").distinct().collect()]
    return read_xlsx(manifest.sparkSession, paths, schema, sheet)


def read_xlsx(spark: SparkSession, path: str | list[str], schema: str | T.StructType, sheet: str | None = None,
              header: bool = True, file_name_column: str | None = None) -> DataFrame:
    """Read workbooks (``*.xlsx``) with a declared schema: files, or all those of a folder.

    Spark reads the files, so they may be on any store it reaches; a task
    holds one workbook at a time.  ``file_name_column`` names a string
    column of ``schema`` that receives the file name.  A workbook lacking
    ``sheet`` fails the read with an error naming the file.
    """
    ship_package(spark)
    empty = spark.createDataFrame([], schema)
    rows = SheetRows(empty.schema, empty.toArrow().schema, sheet, header, file_name_column)
    books = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    return books.select("path", "content").mapInArrow(rows, empty.schema)
