"""Cell XML rendered by Spark expressions, ahead of the workbook writer.

Turning report cells into sheet XML is the bulk of writing a workbook.
Done here with built-in column functions, it runs in the JVM with code
generation on every partition; the Python writer then only streams each
row's pre-rendered text into its file.  The rules are those of
``ooxml.cell_xml``: text as inline strings with XML-unsafe characters as
``_xHHHH_``, numbers with fixed style indexes, booleans, and dates and
timestamps as day serials (as text before 1900-03-01).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.sinks.ooxml import MAX_CELL_CHARS, NUMBER_FORMATS, ROW_PLACEHOLDER

# Characters that XML 1.0 cannot carry, or changes (a carriage return), written as _xHHHH_ escapes.
XML_UNSAFE = [chr(c) for c in list(range(0x00, 0x09)) + [0x0B, 0x0C, 0x0D] + list(range(0x0E, 0x20))] \
    + ["\ufffe", "\uffff"]


# The same characters as one Java regular-expression class, to test a text once.
XML_UNSAFE_CLASS = "[\\x00-\\x08\\x0B-\\x0D\\x0E-\\x1F\\x{FFFE}\\x{FFFF}]"


def xml_text(v: Column) -> Column:
    """Text escaped for a sheet cell.  The rare escapes run only on texts that
    need them, so a plain text costs two scans besides the three entity
    replacements."""
    out = F.when(F.instr(v, "_x") > 0,
                 F.regexp_replace(v, "_(?=x[0-9A-Fa-f]{4}_)", "_x005F_")).otherwise(v)
    unsafe = out
    for ch in XML_UNSAFE:
        unsafe = F.replace(unsafe, F.lit(ch), F.lit(f"_x{ord(ch):04X}_"))
    out = F.when(out.rlike(XML_UNSAFE_CLASS), unsafe).otherwise(out)
    out = F.replace(out, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def column_letters(i: Column) -> Column:
    """Spreadsheet column letters of a 0-based column index (A .. XFD)."""
    def letter(n):
        return F.char(F.lit(65) + n)
    j2 = i - 26
    j3 = i - 702
    return (F.when(i < 26, letter(i))
            .when(i < 702, F.concat(letter(F.floor(j2 / 26)), letter(j2 % 26)))
            .otherwise(F.concat(letter(F.floor(j3 / 676)), letter(F.floor(j3 / 26) % 26),
                                letter(j3 % 26))))


def style_index(fmt: Column, default: str) -> Column:
    """Style index of a number format (its position in ``NUMBER_FORMATS``)."""
    styles = F.create_map(*[x for i, f in enumerate(NUMBER_FORMATS) for x in (F.lit(f), F.lit(str(i)))])
    f = F.coalesce(fmt, F.lit(default))
    return F.coalesce(F.element_at(styles, f),
                      F.raise_error(F.concat(F.lit("unknown number format "), f)))


def _cell(c: Column, i: Column) -> Column:
    ref = F.concat(column_letters(i), F.lit(ROW_PLACEHOLDER))
    kind, value, fmt = c.getField("kind"), c.getField("value"), c.getField("format")

    def text_cell(v):
        too_long = F.length(v) > MAX_CELL_CHARS
        msg = F.concat(F.lit("a cell holds "), F.length(v).cast("string"),
                       F.lit(f" characters; a cell holds at most {MAX_CELL_CHARS}"))
        return F.when(too_long, F.raise_error(msg)).otherwise(F.concat(
            F.lit('<c r="'), ref, F.lit('" t="inlineStr"><is><t xml:space="preserve">'),
            xml_text(v), F.lit("</t></is></c>")))

    def number_cell(v, style):
        return F.concat(F.lit('<c r="'), ref, F.lit('" s="'), style, F.lit('"><v>'), v,
                        F.lit("</v></c>"))

    day = F.substring(value, 1, 10).try_cast("date")
    first = F.lit("1900-03-01").cast("date")
    epoch = F.lit("1899-12-30").cast("date")
    date_serial = F.date_diff(day, epoch).cast("string")
    millis = (F.substring(value, 12, 2).try_cast("int") * 3_600_000
              + F.substring(value, 15, 2).try_cast("int") * 60_000
              + F.substring(value, 18, 2).try_cast("int") * 1000
              + F.coalesce(F.substring(value, 21, 3).try_cast("int"), F.lit(0)))
    ts_serial = (F.date_diff(day, epoch) + millis / F.lit(86_400_000.0)).cast("string")
    boolean = F.concat(F.lit('<c r="'), ref, F.lit('" t="b"><v>'),
                       F.when(value.isin("1", "true", "True"), F.lit("1")).otherwise(F.lit("0")),
                       F.lit("</v></c>"))
    rendered = (F.when(kind == "n", number_cell(value, style_index(fmt, "General")))
                .when(kind == "b", boolean)
                .when((kind == "d") & (day >= first),
                      number_cell(date_serial, style_index(fmt, "yyyy-mm-dd")))
                .when((kind == "t") & (day >= first),
                      number_cell(ts_serial, style_index(fmt, "yyyy-mm-dd hh:mm:ss.000")))
                .otherwise(text_cell(value)))
    return F.when(c.isNotNull() & value.isNotNull(), rendered)


def render_cells(cells: Column) -> Column:
    """One row's cells as sheet XML; null cells are left out."""
    return F.array_join(F.transform(cells, _cell), "")
