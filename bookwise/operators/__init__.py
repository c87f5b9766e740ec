"""Generic DataFrame operators used by the business jobs."""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions by value when Spark sends them to tasks.

    Grouped pandas functions defined in this package then run on executors
    that do not have the package installed (the usual case when a job is
    submitted from a notebook or a driver-only environment).
    """
    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
