"""Reading the folder of Parquet tables the jobs start from.

A tables folder holds one ``<name>.parquet`` per table: ``watchlist``,
``page_fetches``, ``offer_snapshots`` and the star (``fornecedores``,
``sellers``, ``products``, ``listings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_in_order(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table with ``_file`` and ``_row`` columns giving its stored row order.

    The order comes from the file path and the row index inside the file, so it
    does not depend on how Spark splits the files into partitions.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def stream_path(tables_dir: str, name: str) -> str:
    """A path a file stream can read the table from.

    A stream source needs a folder or a glob; this glob matches exactly the
    table's file (or folder) and nothing beside it.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
