"""visitlens: visit-log analytics on Spark.

Raw check-in/check-out exports become clean visit tables, calendar and
category features, interval occupancy, hourly-weather enrichment, fitted
preprocessing, regression models, serial-dependence tests, residual
diagnostics and clustering.  Every operator is a DataFrame transformation or a
``pyspark.ml`` stage whose row work runs on Spark executors.
"""

__version__ = "0.1.0"


def _ship_executor_code() -> None:
    """Send the modules whose functions run inside Python tasks along with the tasks.

    Executors then need only NumPy, pandas and PyArrow, not an installed copy of
    this package.
    """
    import importlib

    from pyspark import cloudpickle

    for name in ("visitlens.operators.partials", "visitlens.operators.neural", "visitlens.operators.mars",
                 "visitlens.operators.sequence", "visitlens.functions.stats"):
        try:
            cloudpickle.register_pickle_by_value(importlib.import_module(name))
        except ImportError:
            pass


_ship_executor_code()
