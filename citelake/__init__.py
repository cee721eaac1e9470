"""Spark pipeline for citation records: daily loads, a keyed store, audits and reports.

Job modules contain two kinds of functions. Transformations take DataFrames and implement the logic.
Entry points take ``(spark, data_dir)``, apply that logic to the tables in a data directory and
return the result. Entry points that also write output accept ``out_dir``, which defaults to a new
path in the cluster's shared directory.
"""

__version__ = "0.1.0"
