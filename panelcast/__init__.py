"""panelcast: daily store x SKU demand analytics on Spark DataFrames.

Ingest a raw demand feed into a clean panel, profile and clean it, build
calendar and window features, fit per-series and global forecasters, score
and combine forecasts, and monitor drift. Every operator is a function from
DataFrames to a DataFrame that runs over all series at once.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Grouped and scalar pandas UDFs then run on executors that do not have
    the package installed (no --py-files needed).
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_by_value()
