"""Ready-to-run jobs. Each takes a SparkSession and a source folder and returns a DataFrame.

The source is either a folder of Parquet extracts or a loaded warehouse, in which case its
materialized layers are read. Jobs that write output accept ``warehouse_dir`` or ``model_dir`` and
default to a temporary folder that exists for the lifetime of the Spark application.

Modules ending in ``_sql`` are DuckDB SQL reference implementations, written independently of the
Spark code. The tests compare the results of the two.
"""
