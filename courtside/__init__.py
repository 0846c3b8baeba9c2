"""courtside: box-score analytics on Spark.

Turns landed basketball API data (game records, per-player stat lines, raw
response pages) into clean tables, team-game box-score reports, season
aggregates, ratings and live feeds. Every operator is a plain function from
DataFrames to a DataFrame built from Spark's own expressions, so Catalyst
plans it and it scales out with the cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few Python functions that run inside tasks (pandas UDFs and grouped
# maps) are shipped by value, so executors need no installed copy of this
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
