"""Predefined jobs. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Jobs never modify the input directory. Any output tables are written to a new scratch lake under
``spark.checkpoint.dir``; to persist tables across runs, call the underlying functions with your own ``Lake``.
"""
