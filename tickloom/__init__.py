"""Trade analytics, bulk loading and stream metering on Apache Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame transformations),
``sources`` (readers and writers), ``plans`` (multi-step batch jobs), ``streaming`` (streaming jobs)
and ``models`` (fitted models).
"""

__version__ = "0.1.0"
