"""End-to-end jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write files accept ``output_dir``, which defaults to scratch space, and return the output
read back from those files. The ``sql`` directory has equivalent DuckDB queries for most jobs.
"""
