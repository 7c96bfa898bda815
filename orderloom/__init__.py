"""Order analytics for an online marketplace, on Apache Spark.

Raw exports of orders, items, sellers, customers and geolocation points are cleaned, aggregated
per seller, geocoded and enriched with market closing prices and delivery weather.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
