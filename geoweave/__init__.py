"""geoweave: hotel and weather enrichment by geohash cell on Apache Spark.

Readings are bucketed into geohash cells and averaged per cell and day; each
cell's latest hotel is enriched with the mean of the cell's most recently
updated day.  The same logic runs as batch jobs over archives or raw feeds
and as a Structured Streaming job with a restartable checkpoint.
"""

__version__ = "0.1.0"

from pyspark import cloudpickle as _cloudpickle

import geoweave as _self

# Python functions of this package run inside Spark's Python workers (pandas
# UDFs, the streaming state function).  Pickling them by value means executors
# need only PySpark, not an installed copy of this package.
_cloudpickle.register_pickle_by_value(_self)
