"""File extracts: Parquet, CSV and JSON lines with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Text formats carry timestamps as ISO 8601 with microseconds, so a text
# extract keeps the precision of the source table.
TEXT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def extract(spark: SparkSession, path: str, format: str, schema: str | StructType | None = None,
            **options) -> DataFrame:
    """Load a dataset of ``format`` (parquet, csv, json) with a declared schema.

    Text formats must be given a schema: inferring one reads the data an
    extra time and can change types from one extract to the next.  CSV is
    read with a header row; malformed rows fail the read.  Large text files
    are split over tasks.  If texts in a CSV file hold line breaks, pass
    ``multiLine=True``, which reads each file in one task.
    """
    if format in ("csv", "json") and schema is None:
        raise ValueError(f"{format} extracts need a declared schema")
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if format in ("csv", "json"):
        reader = reader.options(**TEXT_OPTIONS).option("mode", "FAILFAST")
    if format == "csv":
        reader = reader.option("header", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


#: Rows in a compressed text file, which one task has to read whole.
COMPRESSED_FILE_ROWS = 1_000_000


def write_text_extract(df: DataFrame, path: str, format: str, compression: str | None = None) -> None:
    """Write an extract as CSV (with header) or JSON lines, readable by ``extract``.

    ``compression`` (such as gzip) makes files about ten times smaller, but
    they can't be split over tasks, so each gets a limited number of rows.
    """
    w = df.write.mode("overwrite").options(**TEXT_OPTIONS)
    if compression:
        w = w.option("compression", compression).option("maxRecordsPerFile", COMPRESSED_FILE_ROWS)
    if format == "csv":
        # Blanks around a text are part of it.
        w = w.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    w.format(format).save(path)


def append_extracts(frames: Sequence[DataFrame], distinct: bool = False) -> DataFrame:
    """Stack extracts by column name; a column missing from a drop is null there."""
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.distinct() if distinct else out
