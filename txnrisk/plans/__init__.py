"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write tables, models or reports accept an `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules provide independent SQL reference queries for cross-checking results.
"""
