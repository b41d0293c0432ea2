"""Batch jobs. Each takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql.py`` with equivalent
DuckDB SQL queries, which the tests use as a reference.
"""
