"""fleetlens: database-server fleet telemetry analytics on Apache Spark.

Every report is a plain function from DataFrames to a DataFrame, so Catalyst
sees one logical plan per report and can push filters and projections into the
Parquet scans.  Each report module also offers a ``*_from`` entry point of
``(spark, root)`` that reads the exported tables below ``root`` and runs the
report over all of them.
"""

__version__ = "0.1.0"
