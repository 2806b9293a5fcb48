"""trendlens: trending pageviews, news digests, near-duplicate stories and
k-anonymous pageview releases as Spark DataFrame and Structured Streaming jobs.

The few Python helpers that run inside tasks (Unicode normalisation, the
default summariser, page fetch transports) are shipped by value, so workers
need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
