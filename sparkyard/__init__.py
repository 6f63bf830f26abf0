"""sparkyard: Spark-native data jobs for trip warehousing, streams, markets, models and retrieval.

Every job is a lazy DataFrame plan. Operators take column names and DataFrames; the
plans in ``sparkyard.plans`` and ``sparkyard.streaming`` wire them into complete jobs
that read landed Parquet tables from a folder given by the caller.
"""

__version__ = "0.1.0"
