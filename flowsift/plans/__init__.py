"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory on shared scratch storage.
Where a job can be expressed in plain SQL, ``<module>_sql`` holds a DuckDB reference query that tests compare it with.
"""
