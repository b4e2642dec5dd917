"""Ship Python code that runs inside Spark tasks along with the task itself.

Functions from an importable module are normally pickled by reference, so
Python workers must be able to import this package. Registering a module for
pickling by value sends its functions' code with each task instead, so the
package need not be installed on the executors.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
