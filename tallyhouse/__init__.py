"""PySpark jobs for day-to-day data warehouse operations.

``functions`` contains column expressions, ``operators`` transformations and batch jobs, ``sources`` the
connectors for tables, files, databases and topics, ``streaming`` the streaming jobs, and ``plans``
predefined queries over a directory of raw tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the Python helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
