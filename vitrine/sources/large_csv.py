"""CSV files read by many tasks each, with every record's line number.

Spark splits a large file into blocks of lines.  A quoted field may hold line breaks, so whether a
line starts a record depends on all quotes before it.  Lines and quotes are counted for each block;
from these counts every block knows its first line's number and whether it starts inside quotes.
Only blocks that hold a field with line breaks have their lines put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.session import materialize


def csv_records(spark: SparkSession, root: str, pattern: str, min_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The records of files larger than ``min_bytes``, as text, and the files that aren't UTF-8 text.

    Records have ``path``, ``line_no`` (of their first line, from 1), ``text`` and the file's first
    record as ``header``; blank lines and headers are left out.  A quote that is never closed makes
    the rest of its file one record.
    """
    meta, value = F.col("_metadata"), F.col("value")
    text = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(root)
            .filter(meta["file_size"] > min_bytes))
    quotes = F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))
    lines = materialize(text.select(meta["file_path"].alias("path"), meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("at"),
                                    (quotes % 2).alias("odd"), "value"), "csv-lines")
    in_file = Window.partitionBy("path").orderBy("block")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.sum("odd").alias("odds"),
                                                F.min(F.is_valid_utf8("value")).alias("valid"))
    blocks = materialize(blocks.select(
        "path", "block", "odds", F.min("valid").over(Window.partitionBy("path")).alias("valid"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"),
        (F.coalesce(F.sum("odds").over(earlier), F.lit(0)) % 2).alias("inside")), "csv-blocks")
    rows = (lines.join(blocks.filter("valid"), ["path", "block"])
            .select("path", "block", "odd", "odds", "inside", "value", (F.col("at") + F.col("shift")).alias("line_no")))
    plain = (F.col("odds") == 0) & (F.col("inside") == 0)
    records = rows.filter(plain).select("path", "line_no", F.col("value").alias("text")).union(_joined(rows.filter(~plain)))
    records = records.filter(~F.col("text").isin("", "\r"))
    headers = records.groupBy("path").agg(F.min("line_no").alias("line_no"))
    headers = materialize(records.join(headers, ["path", "line_no"]).select("path", F.col("line_no").alias("header_line"), F.col("text").alias("header")), "csv-headers")
    return records.join(headers, "path").filter(F.col("line_no") > F.col("header_line")), blocks.filter(~F.col("valid")).select("path").distinct()


def _joined(rows: DataFrame) -> DataFrame:
    """The records of blocks with line breaks in fields; a record belongs to the block that it starts in."""
    in_block = Window.partitionBy("path", "block").orderBy("line_no")
    before = F.coalesce(F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("inside")
    marked = rows.withColumn("start", F.when(before % 2 == 0, F.col("line_no")))
    marked = marked.withColumn("start", F.max("start").over(in_block))
    last = marked.groupBy("path", "block").agg(F.max("start").alias("last"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("path", "block", F.max("last").over(earlier).alias("carried"))
    parts = marked.join(carried, ["path", "block"]).withColumn("start", F.coalesce("start", "carried"))
    return parts.groupBy("path", "start").agg(F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("parts")).select(
        "path", F.col("start").alias("line_no"), F.array_join(F.col("parts.value"), "\n").alias("text"))
