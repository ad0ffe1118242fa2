"""vitrine: marketplace price monitoring on Spark.

The package turns stored product pages and saved offer snapshots into a star
schema (suppliers, sellers, products and one fact per observation) and builds
price and rating reports over that star.  Every job is a DataFrame transform,
so the same code runs on a laptop and on a large cluster.

Layout:

* ``vitrine.functions``  column expressions: text, prices, ratings, titles, JSON-LD
* ``vitrine.sources``    readers and writers: tables, workbooks, CSV snapshots, star
* ``vitrine.operators``  jobs over DataFrames: extraction, cleaning, loading, reports
* ``vitrine.plans``      end-to-end jobs that read a folder of tables
* ``vitrine.streaming``  incremental versions of loading, extraction and reports
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to executors by value.

    Python code that runs in tasks (the Arrow UDFs and file decoders) then
    needs no installation of this package on the executors.
    """
    try:
        import sys

        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
