"""Running this package's Python code on executors that do not have it installed.

Functions of a module named here travel with their own code inside each task.
"""

import sys

from pyspark import cloudpickle


def send_by_value(module: str) -> None:
    """Send functions and classes of ``module`` to the workers by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module])
