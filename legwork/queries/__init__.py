"""Predefined jobs and reports over a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Queries that publish tables also take
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Each query module has
a companion `*_sql` module with the equivalent DuckDB SQL; the tests compare their results.
"""
