"""Ranking CSV files: one small table per ranking, header first, rows in rank order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.snapshots import CSV_AS_IT_IS

_EMPTY_TEXT = "\x01"  # marks an empty text while a file is read

CHEAPEST_FILE = "rank_top5_mais_baratos.csv"
BEST_RATED_FILE = "rank_top5_melhor_avaliados.csv"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write a small, already ordered result as one CSV file named ``file_name``.

    The rows are written by one task into a staging folder created here, the
    part file is renamed onto ``folder/file_name`` in one step (an earlier file
    there is replaced by the rename) and the staging folder is removed.  Meant
    for top-k outputs, whose size is bounded by k.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging_{file_name}"
    df.coalesce(1).write.mode("overwrite").options(**CSV_AS_IT_IS).csv(staging)
    fs, staging_path = _fs(spark, staging)
    jvm = spark.sparkContext._jvm
    parts = [st.getPath() for st in fs.listStatus(staging_path) if st.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(parts[0], target, options)
    fs.delete(staging_path, True)
    return f"{folder.rstrip('/')}/{file_name}"


def read_ranking_csv(spark: SparkSession, path: str, value_col: str) -> DataFrame:
    """Read a ranking file back; ``rank`` is the line order (1 = first data line).

    An empty field is NULL, and one in quotes is an empty text.
    """
    schema = T.StructType([
        T.StructField("id_product", T.LongType()), T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()), T.StructField("product_code", T.StringType()),
        T.StructField(value_col, T.DoubleType())])
    df = (spark.read.options(**CSV_AS_IT_IS, multiLine=True, emptyValue=_EMPTY_TEXT).schema(schema).csv(path)
          .withColumn("_line", F.monotonically_increasing_id()).replace(_EMPTY_TEXT, "", ["brand", "model", "product_code"]))
    return (df.withColumn("rank", F.row_number().over(Window.orderBy("_line")).cast("int"))
            .drop("_line"))


def write_rankings(cheapest: DataFrame, best_rated: DataFrame, folder: str) -> DataFrame:
    """Write both rankings as CSV files into ``folder`` and return them read back.

    Output rows: ranking ('mais_baratos' or 'melhor_avaliados'), rank, id_product,
    brand, model, product_code, value.
    """
    spark = cheapest.sparkSession
    cols = ["id_product", "brand", "model", "product_code"]
    p1 = write_single_csv(cheapest.orderBy("rank").select(*cols, "price"), folder, CHEAPEST_FILE)
    p2 = write_single_csv(best_rated.orderBy("rank").select(*cols, "avaliacao"), folder, BEST_RATED_FILE)
    a = read_ranking_csv(spark, p1, "price").select(
        F.lit("mais_baratos").alias("ranking"), "rank", *cols, F.col("price").alias("value"))
    b = read_ranking_csv(spark, p2, "avaliacao").select(
        F.lit("melhor_avaliados").alias("ranking"), "rank", *cols, F.col("avaliacao").alias("value"))
    return a.unionByName(b)
