"""How snapshots arrive: rejected rows of each daily load, and how late observations come."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.values import timestamp_day_first, timestamp_from_text
from vitrine.operators.warehouse import REASONS, prepare_batch


def load_date(source_file: Column) -> Column:
    """The day in the path of a snapshot file, ``snapshots/YYYY-MM-DD/...``; NULL if there is no valid one."""
    day = F.regexp_extract(source_file, r"^snapshots/(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(day != "", day.try_cast("date"))


def rejected_reasons_daily(raw: DataFrame) -> DataFrame:
    """For each daily load and reason, how many rows were rejected (0 if none) and how many the load has."""
    counts = prepare_batch(raw).groupBy(load_date(F.col("source_file")).alias("load_date")).agg(
        F.count("*").alias("rows_read"), *(F.count_if(F.col("reason") == r).alias(r) for r in REASONS))
    each = F.explode(F.array(*(F.struct(F.lit(r).alias("reason"), F.col(f"`{r}`").alias("n_rejected")) for r in REASONS)))
    return counts.select("load_date", "rows_read", each.alias("r")).select("load_date", "r.*", "rows_read")


def arrival_delays(raw: DataFrame) -> DataFrame:
    """Days from collection to snapshot, and the share of rows that have arrived by then.

    ``n_second_format`` counts rows whose time is written day first.  Copies of a file's line count once.
    """
    lines = raw.select("source_file", "line_no", "data_coleta").distinct()
    first, second = timestamp_from_text(F.col("data_coleta")), timestamp_day_first(F.col("data_coleta"))
    delays = (lines.select(F.datediff(load_date(F.col("source_file")), F.to_date(F.coalesce(first, second))).alias("delay_days"),
                           (first.isNull() & second.isNotNull()).alias("second"))
              .groupBy("delay_days").agg(F.count("*").alias("n_rows"), F.count_if("second").alias("n_second_format")))
    known = F.when(F.col("delay_days").isNotNull(), F.col("n_rows"))
    so_far = F.sum(known).over(Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0))  # a row for each delay
    share = F.when(F.col("delay_days").isNotNull(), so_far / F.sum(known).over(Window.partitionBy()))
    return delays.select("delay_days", "n_rows", "n_second_format", share.alias("share_within"))
