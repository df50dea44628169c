import datetime as dt
import os
import tempfile
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.sinks import Sheet, build_report, read_delivered, read_xlsx, write_xlsx
from ledgerloom.sinks.ooxml import WorkbookError

SCHEMA = ("id bigint, text string, amount decimal(20,2), ratio double, flag boolean, "
          "day date, ts timestamp_ntz")


def odd_rows():
    # Made-up cell values for the test: nulls, empty text, Cyrillic, markup
    # characters, control characters, padding, formula-like text, a 16-digit id.
    return [
        (1, None, Decimal("1234.50"), 0.5, True, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 10, 30)),
        (2, "", Decimal("-0.01"), None, False, dt.date(1900, 2, 28), None),
        (3, "Привет, мир", None, 1e-7, None, None, dt.datetime(2024, 2, 29, 23, 59, 59, 999000)),
        (4, "<&> \"quoted\"", Decimal("99999999999999.99"), -2.25, True, dt.date(2024, 12, 30), None),
        (5, "  padded  ", Decimal("0.00"), 3.0, False, dt.date(1970, 1, 1), None),
        (6, "=1+1", Decimal("7"), 0.0, True, dt.date(2099, 12, 31), None),
        (1234567890123456, "tab\there\x01bell_x0041_x0042_ a\r\nb", Decimal("1.10"), 12345.678, False, None, None),
    ]


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="ledgerloom-wb-")


def test_round_trip_keeps_values(spark, out_dir):
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    report = build_report([Sheet("data", df, ["id"])], book="odd")
    manifest = write_xlsx(report, out_dir).collect()
    assert len(manifest) == 1 and manifest[0].n_rows == 7
    back = read_xlsx(spark, manifest[0].path, SCHEMA, sheet="data")
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_is_inline_never_formula(spark, out_dir):
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    m = write_xlsx(build_report([Sheet("data", df, ["id"])], book="odd"), out_dir).collect()
    with zipfile.ZipFile(m[0].path) as z:
        xml = z.read("xl/worksheets/sheet1.xml").decode()
        names = set(z.namelist())
    assert "<f>" not in xml and "=1+1" in xml
    assert {"[Content_Types].xml", "_rels/.rels", "xl/workbook.xml", "xl/styles.xml"} <= names
    # the header row holds the column names as text
    assert '<c r="A1" t="inlineStr"><is><t xml:space="preserve">id</t>' in xml


def test_parts_split_at_max_rows_and_empty_books(spark, out_dir):
    rows = [("a", i) for i in range(1, 6)] + [("b", 1)]
    df = spark.createDataFrame(rows, "recipient string, row_id bigint")
    books = spark.createDataFrame([("a",), ("b",), ("c",), ("../x",)], "book string")
    report = build_report([Sheet("s", df, ["row_id"], columns=["row_id"])], book=df.recipient,
                          books=books, max_rows=2)
    m = {(r.book, r.part): r for r in write_xlsx(report, out_dir).collect()}
    assert {k: v.n_rows for k, v in m.items()} == {
        ("a", 1): 2, ("a", 2): 2, ("a", 3): 1, ("b", 1): 1, ("c", 1): 0, ("../x", 1): 0}
    for r in m.values():
        assert os.path.dirname(r.path) == out_dir and os.path.exists(r.path)
    got = read_xlsx(spark, out_dir, "row_id bigint, source string", sheet="s",
                    file_name_column="source").collect()
    assert sorted(r.row_id for r in got) == [1, 1, 2, 3, 4, 5]


@pytest.fixture
def mounted_store(spark, out_dir):
    """A store that only Spark's file systems can open, and the folder behind it."""
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.reports.link./books", f"file://{out_dir}")
    return "viewfs://reports/books"


def test_delivery_to_a_store_that_python_cannot_open(spark, mounted_store, out_dir):
    path = f"{mounted_store}/daily"
    df = spark.createDataFrame(odd_rows(), SCHEMA)
    for rows in (df.limit(2), df):  # the second run replaces the first one's file
        manifest = write_xlsx(build_report([Sheet("data", rows, ["id"])], book="Отчёт, день"), path)
    entry, = manifest.collect()
    assert (entry.book, entry.part, entry.n_rows) == ("Отчёт, день", 1, 7) and entry.path.startswith(path)
    assert sorted(read_delivered(manifest, SCHEMA, "data").collect()) == sorted(df.collect())
    assert sorted(f for f in os.listdir(f"{out_dir}/daily") if not f.endswith(".crc")) == sorted([os.path.basename(entry.path), "manifest.jsonl"])


def test_files_hold_nothing_but_the_workbook(spark, out_dir):
    df = spark.createDataFrame([(i, "x" * i) for i in range(300)], "id bigint, t string")
    entry, = write_xlsx(build_report([Sheet("s", df, ["id"])], book="b"), out_dir).collect()
    with zipfile.ZipFile(entry.path) as z:
        assert z.testzip() is None and z.comment == b"\n"
    assert sorted(os.listdir(out_dir)) == sorted([os.path.basename(entry.path), "manifest.jsonl"])


def test_report_without_books_has_an_empty_manifest(spark, out_dir):
    df = spark.createDataFrame([], "book string, id bigint")
    assert write_xlsx(build_report([Sheet("s", df, ["id"])], book=F.col("book")), out_dir).collect() == []


def test_reads_names_with_blanks_and_columns_by_position(spark, out_dir):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, t string")
    entry, = write_xlsx(build_report([Sheet("s", df, ["id"])], book="b"), out_dir).collect()
    os.rename(entry.path, os.path.join(out_dir, "Отчёт за день 1%.xlsx"))
    got = read_xlsx(spark, out_dir, "a string, b string, file string", header=False, file_name_column="file").collect()
    assert [tuple(r) for r in got] == [(a, b, "Отчёт за день 1%.xlsx") for a, b in (("id", "t"), ("1", "a"), ("2", None))]


def test_missing_sheet_names_the_file(spark, out_dir):
    df = spark.createDataFrame([(1,)], "x bigint")
    write_xlsx(build_report([Sheet("s", df, ["x"])], book="one"), out_dir).collect()
    with pytest.raises(Exception, match="one-.*has no sheet named 'nope'"):
        read_xlsx(spark, out_dir, "x bigint", sheet="nope").collect()


def test_too_long_text_is_an_error(spark, out_dir):
    df = spark.createDataFrame([(1, "x" * 32768)], "id bigint, t string")
    with pytest.raises(Exception, match="32768 characters"):
        write_xlsx(build_report([Sheet("s", df, ["id"])], book="long"), out_dir).collect()


def test_reads_shared_strings_sparse_cells_and_1904_dates(spark, out_dir):
    # A hand-written workbook in the style of other producers.
    path = os.path.join(out_dir, "foreign.xlsx")
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{ns}" xmlns:r="{rel}"><workbookPr date1904="1"/>'
                   f'<sheets><sheet name="Data" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Type="x" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{ns}"><si><t>name</t></si><si><t>amount</t></si><si><t>day</t></si>'
                   f'<si><r><t>Ив</t></r><r><t>ан</t></r></si></sst>')
        z.writestr("xl/worksheets/data.xml",
                   f'<worksheet xmlns="{ns}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
                   '<c r="C1" t="s"><v>2</v></c></row>'
                   '<row r="3"><c r="A3" t="s"><v>3</v></c><c r="C3"><v>43465</v></c></row>'
                   '<row r="4"><c r="B4"><f>1+1</f><v>2</v></c></row>'
                   '</sheetData></worksheet>')
    got = read_xlsx(spark, path, "name string, amount double, day date", sheet="Data").collect()
    assert [tuple(r) for r in got] == [("Иван", None, dt.date(2023, 1, 1)), (None, 2.0, None)]


def test_bad_sheet_limits():
    from ledgerloom.sinks.ooxml import WorkbookWriter
    w = WorkbookWriter(os.path.join(tempfile.mkdtemp(), "x.xlsx"))
    with pytest.raises(WorkbookError):
        w.add_row(1, [None] * 16385)


def test_sheets_named_by_a_column_have_numbers_of_their_own(spark):
    rows = spark.range(1005).selectExpr("id", "concat('s', id) AS name")
    report = build_report([Sheet(F.col("name"), rows, ["id"], columns=["id"]), Sheet("last", rows.limit(1), ["id"], columns=["id"])])
    numbers = report.select("sheet_no", "sheet").distinct()
    assert numbers.count() == numbers.select("sheet_no").distinct().count() == 1006
    assert numbers.agg(F.max_by("sheet", "sheet_no")).first()[0] == "last"
