"""Dense, ordered ids without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by the order key (the same
exchange ``orderBy`` uses), each row gets its position inside its partition,
and a tiny table of per-partition counts turns positions into global ids.
Only that table -- one row per partition -- is broadcast.

The sorted, numbered rows are written once to the shared work folder before
the counts are taken, so both uses see the same numbering even if an
executor is lost and tasks are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def assign_ordinals(df: DataFrame, order: list[Column | str], id_col: str,
                    start: int = 1) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order`` (ties in any order).

    The numbered rows are stored, so the ids stay fixed when the result is reused.
    """
    tmp = "__vitrine_mid"
    numbered = materialize(df.orderBy(*order).withColumn(tmp, F.monotonically_increasing_id()), "ordinals")
    pid = F.shiftright(F.col(tmp), _PART_BITS)
    pos = F.col(tmp) - F.shiftleft(pid, _PART_BITS)
    counts = numbered.groupBy(pid.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"))
    out = (numbered.withColumn("__pid", pid)
           .join(F.broadcast(offsets), "__pid", "inner")
           .withColumn(id_col, (F.coalesce(F.col("__off"), F.lit(0)) + pos + F.lit(start)).cast("long")))
    return out.drop(tmp, "__pid", "__off")
