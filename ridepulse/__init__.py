"""ridepulse: trip-demand analytics on Spark.

Loads monthly ride-hailing trip files, a zone lookup and an hourly weather
feed; derives calendar features; counts demand by time, zone and borough;
profiles and cleans trip measures; computes histograms, densities,
statistical tests and baseline forecasts.  Every operator is a DataFrame
transformation built from Spark expressions so that the same code runs on
a laptop or a large cluster.
"""

import sys

from pyspark import cloudpickle

# functions that run inside tasks travel whole, so workers need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
