"""Keeping one row of each group of alike documents, told by id and text, since ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_keys(text: Column) -> dict[str, Column]:
    """Two numbers that together stand for a text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return {"high": F.xxhash64(F.lit(0), text), "low": F.xxhash64(F.lit(1), text)}


def first_of_group() -> Column:
    """Aggregates a group's ``id``, ``high`` and ``low`` to those of the row with the smallest id; rows without an id come last."""
    return F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "high", "low"))


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents that ``kept`` names by ``id``, ``high`` and ``low``, each once."""
    names = kept.select(F.col("id").alias("_id"), F.col("high").alias("_of_high"), F.col("low").alias("_of_low"))
    keys = text_keys(F.col(text_col))
    rows = docs.withColumns({"_high": keys["high"], "_low": keys["low"]})
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_high") == F.col("_of_high")) & (F.col("_low") == F.col("_of_low"))
    return rows.join(names, same, "left_semi").dropDuplicates([id_col, "_high", "_low"]).select(docs.columns)
