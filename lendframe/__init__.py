"""Loan-default analytics on Apache Spark.

``functions``  column expressions: ratios, bands, installments, labels
``operators``  DataFrame transformations: features, checks, preprocessing, metrics, scoring
``models``     fitted models, distributed training and hyperparameter search
``sources``    table definitions, readers, writers and the model registry
``plans``      batch jobs, each taking a SparkSession and a data directory
``streaming``  streaming jobs
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
