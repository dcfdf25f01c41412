"""Plain (unzipped) CSV report files.

Large plain files are split across read tasks by Spark's CSV reader. Columns are bound by each
file's own header line, and every data line keeps its position in its file:

* each row carries its file, the start offset of the split it was read from, and a
  ``monotonically_increasing_id`` that counts consecutively within a task, so a row's
  position within its split is its id minus the split's smallest id;
* a split's first line in the file is the number of lines in the file's earlier splits, a
  running sum over one small row per split;
* the header is line 0 of the split that starts the file; its names give, per file, the
  position of each report column.

No task ever holds a whole file, and only per-split and per-file figures are grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatrack.schema import HEADER_TO_COLUMN, REPORT_COLUMNS
from seatrack.sources.archives import type_reports

_COLUMN_TO_HEADER = {c: h for h, c in HEADER_TO_COLUMN.items()}
#: Columns that a file may have; a wider one fails the job.
MOST_COLUMNS = 64


def scan_csv(spark: SparkSession, paths: str | list[str], glob: str | None = None) -> DataFrame:
    """Report rows of plain CSV files: file_name (the file's base name), line_no (1-based data
    line) and the 26 report columns typed, with missing values as NULL, and ``extra`` (NULL
    unless the file has columns the feed does not define). Files may differ in their columns; one
    without a column of the feed fails the job. So does a line with more fields than its file's header, and a
    quoted text with a line break: lines are read apart, so that large files can be split. Files with
    such texts can be read as archives."""
    reader = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    paths = [paths] if isinstance(paths, str) else paths
    fields = ", ".join(f"_{i} string" for i in range(MOST_COLUMNS))
    options = {"quote": '"', "escape": '"', "emptyValue": "", "maxCharsPerColumn": "-1"}
    line = F.col("value")
    values = F.from_csv(line, fields, options)
    too_wide = F.concat(F.lit(f"more than {MOST_COLUMNS} columns in "), "file_name")
    # Quotes within a quoted text are doubled, so only a text that goes on in the next line has an odd number.
    broken = F.concat(F.lit("line break within quotes in "), "file_name", F.lit(": "), F.left(line, F.lit(200)))
    bare = F.when(line.contains('"'), F.regexp_replace(line, '"[^"]*"', "")).otherwise(line)
    rows = reader.text(paths).where(F.trim(line) != "").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        "value",
    )

    def parsed(rows: DataFrame) -> DataFrame:
        """With the fields of each line. Commas outside of quotes give their number: the parser doesn't tell
        empty fields at the end from absent ones."""
        width = F.length("bare") - F.length(F.replace("bare", F.lit(","), F.lit(""))) + 1
        checked = (
            F.when(line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1), F.raise_error(broken))
            .when(F.col("width") > MOST_COLUMNS, F.raise_error(too_wide))
            .otherwise(F.array(*[f"v._{i}" for i in range(MOST_COLUMNS)]))
        )
        fielded = rows.withColumns({"v": values, "bare": bare}).withColumn("width", width)
        return fielded.withColumn("values", checked).drop("v", "bare", "value")

    splits = rows.groupBy("path", "split").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("first_line", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One row per split and one per file: bounded by the file listing Spark plans from, so
    # they are broadcast. A shuffle join on the file instead would send a whole file to one
    # task.
    offsets = F.broadcast(splits.select("path", "split", "first_id", "first_line"))
    numbered = rows.join(offsets, ["path", "split"])
    numbered = numbered.withColumn(
        "line_no", (F.col("first_line") + F.col("id") - F.col("first_id")).cast("long")
    )
    absent = F.array_except(F.array(*map(F.lit, HEADER_TO_COLUMN)), "values")
    no_column = F.concat("file_name", F.lit(" has no column "), F.array_join(absent, ", "))
    unknown = F.filter(
        F.transform("values", lambda name, i: F.struct(name.alias("name"), i.alias("at"))),
        lambda x: x["name"].isNotNull() & ~x["name"].isin(*HEADER_TO_COLUMN),
    )
    # Only the header lines are parsed for this, not all lines.
    headers = parsed(numbered.where(F.col("line_no") == 0)).select(
        "path",
        F.when(F.size(absent) == 0, unknown).otherwise(F.raise_error(no_column)).alias("unknown"),
        F.col("width").alias("columns"),
        *[
            F.array_position("values", _COLUMN_TO_HEADER[c]).cast("int").alias(f"_at_{c}")
            for c in REPORT_COLUMNS
        ],
    )
    pairs = F.transform(
        "unknown", lambda x: F.concat(x["name"], F.lit("="), F.coalesce(F.get("values", x["at"]), F.lit("")))
    )
    data = parsed(numbered.where(F.col("line_no") > 0)).join(F.broadcast(headers), "path")
    where = F.concat(F.lit("more fields than columns in "), "file_name", F.lit(" line "), F.col("line_no").cast("string"))
    raw = data.select(
        "file_name",
        F.when(F.col("width") > F.col("columns"), F.raise_error(where)).otherwise(F.col("line_no")).cast("long").alias("line_no"),
        *[
            F.when(F.col(f"_at_{c}") > 0, F.get("values", F.col(f"_at_{c}") - 1)).alias(c)
            for c in REPORT_COLUMNS
        ],
        F.when(F.size("unknown") > 0, F.array_join(pairs, "\x1f")).alias("extra"),
    )
    return type_reports(raw)
