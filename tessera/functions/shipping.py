"""Make functions that run inside Python workers independent of how the package is installed.

Grouped-map and Arrow functions are pickled on the driver and run on executors.
Registering a module for pickling by value ships its code with the function, so
executors need numpy and pyarrow but not this package on their path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
