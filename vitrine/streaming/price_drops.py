"""Falls in the prices of pages, kept right while fetches arrive in any order.

Two folders grow by one part with each micro-batch.  ``prices`` holds the fetches with a
price.  ``changes`` holds the fetches whose previous price is new or has changed: those of the
batch, and those that directly follow one of them in time.  A fetch's last change counts, so a
late page corrects what was reported before it came, and nothing is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.extract import page_fields
from vitrine.streaming.jobs import FILES_PER_BATCH, run_to_end

_PRICES = "fetch_id long, url string, fetched_at timestamp_ntz, price double, epoch long"
_CHANGES = "fetch_id long, url string, fetched_at timestamp_ntz, price double, previous_price double, epoch long"


def add_previous(prices: DataFrame) -> DataFrame:
    """Each fetch once, with ``previous``: the fetch of its page before it (``price``, ``epoch``).

    Fetches are ordered within a page's day, and each day's first one gets the last of the page's
    day before.  So a page that is fetched all the time is worked on in many tasks.
    """
    days = prices.withColumn("day", F.col("fetched_at").cast("date")).repartition("url", "day")
    once = days.groupBy("url", "day", "fetched_at", "fetch_id").agg(F.min("price").alias("price"), F.min("epoch").alias("epoch"))
    last = once.groupBy("url", "day").agg(F.max(F.struct("fetched_at", "fetch_id", "price", "epoch")).alias("last"))
    before = last.select("url", "day", F.lag("last").over(Window.partitionBy("url").orderBy("day")).alias("before"))
    own = F.lag(F.struct("price", "epoch")).over(Window.partitionBy("url", "day").orderBy("fetched_at", "fetch_id"))
    return once.withColumn("own", own).join(before, ["url", "day"]).select(
        "fetch_id", "url", "fetched_at", "price", "epoch",
        F.coalesce("own", F.struct("before.price", "before.epoch")).alias("previous"))


def price_drops_stream(spark: SparkSession, fetches_path: str, out_dir: str, checkpoint: str,
                       files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Report every fetch whose price is below that of the page's fetch before it.

    Reads the page-fetch files that have arrived and returns all drops known so far: ``fetch_id``,
    ``url``, ``fetched_at``, ``price``, ``previous_price`` and ``drop_pct``.  Failed fetches and pages
    without a price are passed over; a fetch that is logged twice counts once.  The result doesn't
    depend on the order of arrival, the size of batches or restarts.
    """
    schema = spark.read.parquet(fetches_path).schema
    pages = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(fetches_path)
    prices_dir, changes_dir = f"{out_dir}/prices", f"{out_dir}/changes"

    def update(batch: DataFrame, epoch: int) -> None:
        priced = page_fields(batch).filter("error is null and preco_num is not null")
        priced.select("fetch_id", "url", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                      F.col("preco_num").alias("price")).write.mode("overwrite").parquet(f"{prices_dir}/epoch={epoch}")
        known = batch.sparkSession.read.schema(_PRICES).parquet(prices_dir)
        touched = known.join(known.filter(F.col("epoch") == epoch).select("url"), "url", "left_semi")
        changed = add_previous(touched).filter((F.col("epoch") == epoch) | (F.col("previous.epoch") == epoch))
        changed.select("fetch_id", "url", "fetched_at", "price", F.col("previous.price").alias("previous_price")
                       ).write.mode("overwrite").parquet(f"{changes_dir}/epoch={epoch}")

    run_to_end(pages.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())
    changes = spark.read.schema(_CHANGES).parquet(changes_dir)
    current = changes.groupBy("fetch_id").agg(F.max_by(F.struct("url", "fetched_at", "price", "previous_price"), "epoch").alias("c"))
    return current.select("fetch_id", "c.*").filter("price < previous_price").withColumn(
        "drop_pct", 100 * (1 - F.col("price") / F.col("previous_price")))
