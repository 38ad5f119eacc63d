"""segmentkit: property, customer and measurement analytics as Spark DataFrame operators.

The library takes raw tables through acquisition (a latest-record snapshot with code
descriptions), profiling, missing-value pruning, outlier fences, exact splits, encoding
and scaling, hypothesis tests and k-means segmentation. Every operator is a function
from DataFrame to DataFrame built from Spark's native expressions, so Catalyst plans it
and the work is partitioned across the cluster.
"""

__version__ = "0.1.0"
