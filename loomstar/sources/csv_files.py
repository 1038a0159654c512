"""CSV source files: header row, every value read as text, line order kept.

Values are read as strings exactly as written (doubled quotes unescaped, quoted
newlines kept when `multi_line` is set), with no type inference; cleaning types
them later. `line_no` numbers the data lines 1..N in file order: files in path
order, and within a file by split and position, so first-row-per-key and
head-sample jobs see the file's own order even when Spark reads it in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomstar.sources.store import new_run_folder


def read_csv_source(spark: SparkSession, path: str, multi_line: bool = False, sep: str = ",") -> DataFrame:
    """Read CSV text files under `path` as string columns plus `line_no`.

    Column names are lower-cased and trimmed. All files need the same header.

    Use multi_line for files with quoted line breaks (such as free-text product
    descriptions); it makes each file one split, so leave it off for large
    single-line files, which then split and read in parallel.
    """
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true" if multi_line else "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # The text is parsed once: lines land in the workspace with the split they come from and a
    # number that rises by one within it. The sizes of the splits before it give the rest.
    names = [c.strip().lower() for c in df.columns]
    place = [F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.monotonically_increasing_id()]
    landed = df.select("*", *place).toDF(*names, "_file", "_block", "_place")
    path = new_run_folder(spark, "csv_lines")
    landed.write.option("compression", "zstd").parquet(path)
    lines = spark.read.schema(landed.schema).parquet(path)
    splits = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_lines"), F.min("_place").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    line_no = F.col("_place") - F.col("_first") + F.col("_before") + 1
    return lines.join(F.broadcast(starts), ["_file", "_block"]).select(*names, line_no.alias("line_no"))
