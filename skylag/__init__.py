"""skylag: flight arrival-delay regression on Spark.

The library reads raw on-time flight records (text exactly as exported), types
and cleans them, encodes and scales features, fits and tunes regression
models with ``pyspark.ml``, scores new flights in batch or from a live status
feed, and reports data quality and model error.  Every function takes and
returns DataFrames; only model parameters and small metric tables reach the
Spark driver.
"""

__version__ = "0.1.0"
