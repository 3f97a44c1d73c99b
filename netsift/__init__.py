"""netsift: clustering and unsupervised anomaly detection for network-connection logs on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), table readers and parsers (``sources``), end-to-end
batch jobs over a folder of tables (``plans``) and Structured Streaming jobs
(``streaming``).
"""

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Serialise this package's functions into the tasks that use them.

    Operators that run numpy code inside tasks (``mapInArrow``) then work on
    executors where the package is not installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_by_value()
