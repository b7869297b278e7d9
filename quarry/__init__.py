"""quarry: a PySpark analytics library for a web shop's data jobs.

The library rebuilds classic warehouse, log, wide-column, graph, stream and
model-training jobs as Spark DataFrame / SQL / Structured Streaming plans.

Layout:
  sources/    readers and writers (parquet, ORC, text, JSON, LIBSVM, JDBC, folders)
  functions/  column expressions (tokens, dates, log fields, SQL shapes)
  operators/  reusable DataFrame operators (cell replay, graph, joins, ids, layout)
  plans/      end-to-end jobs over the shop's tables, each taking (spark, root)
  streaming/  Structured Streaming jobs and a replayable custom source
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value for Python workers.

    Workers then need only PySpark, not an installed copy of this package, to
    run its table functions, pandas steps and stream sources.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
