"""Which columns of a wide numeric table explain a numeric target, computed with Spark.

Subpackages: ``sources`` (tables, analysis rows, uploads), ``functions``
(column expressions), ``operators`` (moments, correlation, PCA, regression,
quantiles), ``plans`` (the named jobs) and ``streaming`` (upload ingest).
"""
