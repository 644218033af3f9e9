"""placeworks: Spark jobs that turn captured business-listing data into publishable tables.

The package is organised by role:

- ``sources``   reading the listing tables, CSV edges, run sinks and the shared work folder
- ``functions`` column-expression helpers (text, URLs, numbers, dates, positional JSON)
- ``operators`` DataFrame -> DataFrame building blocks, one module per domain
- ``plans``     whole jobs of ``(spark, data_dir)`` that read the tables and run operators
- ``streaming`` incremental runs over new files with checkpointed progress
"""

import sys

from pyspark import cloudpickle

# Python steps that run inside Spark tasks (Arrow UDFs, mapInPandas bodies) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
