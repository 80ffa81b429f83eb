"""Uploaded accelerometer files of different dialects as one table of raw lines.

Each file has its own separator, header names and number of columns; columns
count by position.  Files are read line by line by many tasks.  Only where a
quoted cell holds line breaks are a file's lines put together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stored
from tessera.sources.accel import AXES

#: Separators a file can have.
SEPARATORS = [",", ";", "\t", "|"]
_CELLS = [*AXES, "extra"]


def csv_records(lines: DataFrame) -> DataFrame:
    """Join numbered ``lines`` (file_name, line_no, line) that belong to one CSV record.

    A record goes on while a quote is open.  Returns file_name, record_no from 1 and record.
    """
    odd = (F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))) % 2
    marked = lines.withColumn("_odd", odd)
    split_files = stored(marked.where("_odd = 1").select("file_name").distinct(), "split-files")
    whole = lines.join(split_files, "file_name", "left_anti")
    in_order = Window.partitionBy("file_name").orderBy("line_no")
    earlier = F.coalesce(F.sum("_odd").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    joined = (
        marked.join(split_files, "file_name", "left_semi")
        .withColumn("_begins", (earlier % 2 == 0).cast("int"))
        .withColumn("record_no", F.sum("_begins").over(in_order))
        .groupBy("file_name", "record_no")
        .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines"))
    )
    return whole.select("file_name", F.col("line_no").alias("record_no"), F.col("line").alias("record")).unionByName(
        joined.select("file_name", "record_no", F.array_join("_lines.line", "\n").alias("record"))
    )


def recording_lines(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """The cells of all uploaded files, in the form that :mod:`tessera.sources.accel` cleans.

    ``lines``: file_name, line_no, line; ``uploads``: file_name, recording_id and
    column_sep, one row per file.  ``line_no`` of the result is the record's
    place after the header, from 1.  ``extra`` is NULL where the file has no fifth
    column, and empty where it has one without a value.
    """
    records = csv_records(lines).join(uploads, "file_name")
    schema = ", ".join(f"{c} string" for c in _CELLS)
    text = F.regexp_replace("record", "\r$", "")
    cells = None
    for sep in SEPARATORS:
        parsed = F.from_csv(text, schema, {"sep": sep, "quote": '"', "escape": '"'})
        here = F.col("column_sep") == sep
        cells = F.when(here, parsed) if cells is None else cells.when(here, parsed)
    parsed = records.select("file_name", "recording_id", "record_no", cells.alias("cells"))
    wide = parsed.where((F.col("record_no") == 1) & F.col("cells.extra").isNotNull()).select("file_name", F.lit(True).alias("_wide"))
    wide = stored(wide, "wide-files")
    extra = F.when(F.col("_wide"), F.coalesce("cells.extra", F.lit("")))
    return (
        parsed.where("record_no > 1")
        .join(wide, "file_name", "left")
        .select(
            "recording_id", (F.col("record_no") - 1).alias("line_no"), *(F.col(f"cells.{c}") for c in AXES), extra.alias("extra")
        )
    )
