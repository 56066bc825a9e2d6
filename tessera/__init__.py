"""tessera: claims reporting, market data, portfolio and model workflows as Spark jobs.

The package is organised by role:

* ``sources``   - declared table schemas, HTML page extraction, stores and exports
* ``functions`` - column-expression helpers (parsing, safe arithmetic, seeded randoms)
* ``operators`` - reusable DataFrame -> DataFrame building blocks (percentiles,
  windows, smoothing, indicators, portfolio maths, features, models)
* ``plans``     - the named jobs; each takes ``(spark, data_dir)`` and returns a DataFrame
* ``streaming`` - Structured Streaming versions of the ingestion and scoring jobs
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside pandas UDFs are serialised by value, so
# Python workers on any executor run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
