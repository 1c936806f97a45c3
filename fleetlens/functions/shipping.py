"""Make executor-side Python helpers independent of how the package is installed.

The few pandas functions that run on executors are pickled by value (code and
the constants they use), so executors need only pyspark, pandas and numpy, not
this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to executors."""
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass


# Modules that register themselves hold this function, so it travels with them.
ship_by_value(__name__)
