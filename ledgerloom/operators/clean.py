"""Typing text extracts and flattening JSON columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_columns(df: DataFrame, rules: Mapping[str, tuple[Column, Column]],
                  failed: str = "failed", order: Sequence[str] | None = None) -> DataFrame:
    """Replace columns by typed values and list the names of cells that failed.

    ``rules`` maps a column name to ``(value, failed_flag)``, as returned by
    the parsers in ``ledgerloom.functions``.  ``failed`` lists, in column
    order, the names whose flag is true; it is empty when none failed.
    """
    names = list(order or rules.keys())
    flags = [F.when(rules[n][1], F.lit(n)) for n in names]
    out = df.withColumn(failed, F.array_compact(F.array(*flags)))
    for n in names:
        out = out.withColumn(n, rules[n][0])
    return out


def json_valid(c) -> Column:
    """True when text is one JSON value and nothing more, false when null or broken."""
    col = F.col(c) if isinstance(c, str) else c
    # Spark's JSON functions overlook text after the value.  Inside brackets and
    # braces it becomes an error, and so do several values or none.
    alone = F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"value":'), col, F.lit("}"))).isNotNull()
    # They also let single quotes and raw line breaks in strings pass, which strict parsing doesn't.
    strict = F.from_json(F.concat(F.lit('{"value":'), col, F.lit("}")), "value string, _broken string",
                         {"columnNameOfCorruptRecord": "_broken", "allowSingleQuotes": "false"})
    return F.coalesce(alone & closed & strict["_broken"].isNull(), F.lit(False))


def json_field(c, path: str, dtype: str) -> Column:
    """Top-level or nested field of JSON text, converted leniently to ``dtype``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.get_json_object(col, path).try_cast(dtype)


def flatten_json(df: DataFrame, column: str, array_path: str,
                 fields: Mapping[str, tuple[str, str]], index: str = "item_no") -> DataFrame:
    """One row per element of the JSON array at ``array_path`` in ``column``.

    Elements are numbered from 1 by their place, also null ones and those
    that aren't objects, whose fields are null.  Rows where the path holds
    no array, or an empty one, stay as a single row with null fields and
    number.  ``fields`` maps output names to ``(element field, type)``,
    converted leniently.
    """
    found = F.get_json_object(F.col(column), array_path)
    items = F.when(F.json_array_length(found).isNotNull(), F.from_json(found, "array<string>"))
    out = df.select("*", F.posexplode_outer(items).alias("_pos", "_item"))
    for name, (field, dtype) in fields.items():
        out = out.withColumn(name, json_field("_item", f"$.{field}", dtype))
    return out.withColumn(index, (F.col("_pos") + 1).cast("int")).drop("_pos", "_item")
