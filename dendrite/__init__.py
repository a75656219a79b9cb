"""dendrite: train, score and evaluate one-hidden-layer classifiers on Spark.

Functions passed to executors (Arrow kernels) are pickled by value, so the
package need not be installed on the cluster's workers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
