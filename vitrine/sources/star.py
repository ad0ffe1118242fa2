"""The star schema: three dimensions and one fact table.

A star lives in a *location*: a writable root folder with one dataset per
table (``<root>/<table>/load=<id>/part-*.parquet``), optionally on top of a
read-only *seed* folder holding an existing star as ``<table>.parquet`` files.
Each load writes its new rows into its own ``load=<id>`` folder (facts further
split by ``created_month``), dimensions first, facts last.  Running a load
again replaces its own facts only; different loads need different ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.tables import table_path

SUPPLIERS = T.StructType([
    T.StructField("id_fornecedor", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
])
SELLERS = T.StructType([
    T.StructField("id_seller", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("fk_fornecedor", T.LongType()),
])
PRODUCTS = T.StructType([
    T.StructField("id_product", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("variante", T.StringType()),
])
LISTINGS = T.StructType([
    T.StructField("id_list", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("avaliacao", T.DecimalType(3, 2)),
    T.StructField("frete_price", T.DecimalType(12, 2)),
    T.StructField("prazo_entrega", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("fk_product", T.LongType()),
    T.StructField("fk_seller", T.LongType()),
    T.StructField("fk_fornecedor", T.LongType()),
])
SCHEMAS = {"fornecedores": SUPPLIERS, "sellers": SELLERS, "products": PRODUCTS, "listings": LISTINGS}
DIMENSIONS = ("fornecedores", "sellers", "products")


@dataclass(frozen=True)
class Star:
    """The four star tables as DataFrames."""
    fornecedores: DataFrame
    sellers: DataFrame
    products: DataFrame
    listings: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


@dataclass(frozen=True)
class StarLocation:
    """Where a star is stored: appendable ``root`` over an optional read-only ``seed``."""
    root: str
    seed: str | None = None

    def dataset(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def _file_system(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, jpath = _file_system(spark, path)
    return files.exists(jpath)


def path_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder; 0 if there is none."""
    files, jpath = _file_system(spark, path)
    return files.getContentSummary(jpath).getLength() if files.exists(jpath) else 0


def read_star_tables(spark: SparkSession, location: StarLocation) -> Star:
    """Read the four tables with their stored types; nothing is dropped or altered."""
    frames = {}
    for name, schema in SCHEMAS.items():
        parts = []
        if location.seed and path_exists(spark, table_path(location.seed, name)):
            parts.append(_conform(spark.read.parquet(table_path(location.seed, name)), schema))
        ds = location.dataset(name)
        if path_exists(spark, ds):
            # with a declared type, an id such as 007 stays text
            appended = spark.read.schema(T.StructType([*schema.fields, T.StructField("load", T.StringType())])).parquet(ds)
            parts.append(_conform(appended, schema))
        df = parts[0] if parts else spark.createDataFrame([], schema)
        for p in parts[1:]:
            df = df.unionByName(p)
        frames[name] = df
    return Star(**frames)


def read_star(spark: SparkSession, tables_dir: str) -> Star:
    """Read a star stored as ``<table>.parquet`` files in one folder."""
    return read_star_tables(spark, StarLocation(root=f"{tables_dir.rstrip('/')}/.none",
                                                seed=tables_dir))


def write_star(delta: Star, location: StarLocation, load_id: str, new_members: dict[str, int] | None = None) -> None:
    """Append a load's new rows: dimensions first, then facts.

    Each table's rows go to ``<root>/<table>/load=<load_id>``.  Other loads' rows are never
    rewritten, and writing the same ``load_id`` again replaces only that load's own rows.  If the
    number of ``new_members`` is given for each dimension, these are added to the load's own
    instead, and only its facts are replaced.
    """
    for name in (*DIMENSIONS, "listings"):
        df = _conform(delta.table(name), SCHEMAS[name])
        if new_members is not None and not new_members.get(name, 1):
            continue
        writer = df.write.mode("overwrite" if new_members is None else "append")
        if name == "listings":
            # facts are laid out by collection month, so reads bounded in time skip other months
            df = df.withColumn("created_month", F.substring(F.col("created_at").cast("string"), 1, 7))
            writer = df.write.mode("overwrite").partitionBy("created_month")
        writer.parquet(f"{location.dataset(name)}/load={load_id}")


def read_star_jdbc(spark: SparkSession, url: str, properties: dict[str, str], fact_partitions: int = 64,
                   tables: dict[str, str] | None = None) -> Star:
    """Read the star from a relational database.

    ``tables`` maps our table names to the database's (default: the same names).
    The fact table is read in ``fact_partitions`` parallel range queries on
    ``id_list`` between its current minimum and maximum; the dimensions are
    read as single queries.
    """
    names = tables or {}
    frames = {}
    for name in DIMENSIONS:
        frames[name] = _conform(spark.read.jdbc(url, names.get(name, name), properties=properties), SCHEMAS[name])
    facts_table = names.get("listings", "listings")
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id_list) AS lo, MAX(id_list) AS hi FROM {facts_table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        facts = spark.read.jdbc(url, facts_table, properties=properties)
    else:
        facts = spark.read.jdbc(url, facts_table, column="id_list", lowerBound=int(bounds["lo"]),
                                upperBound=int(bounds["hi"]) + 1, numPartitions=fact_partitions,
                                properties=properties)
    frames["listings"] = _conform(facts, LISTINGS)
    return Star(**frames)


def write_star_jdbc(delta: Star, url: str, properties: dict[str, str],
                    tables: dict[str, str] | None = None) -> None:
    """Append a load's new rows to database tables: dimensions first, then facts.

    Each table is appended with batched inserts from every partition in
    parallel; the ids are the ones the load assigned.
    """
    names = tables or {}
    for name in (*DIMENSIONS, "listings"):
        (_conform(delta.table(name), SCHEMAS[name]).write.mode("append")
         .jdbc(url, names.get(name, name), properties=properties))
