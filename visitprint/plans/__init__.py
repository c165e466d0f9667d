"""Predefined queries over a folder of typed tables. Each takes `(spark, folder)` and returns a DataFrame.

By default, query artifacts are written to a new folder under `spark.checkpoint.dir`. Queries expressible in SQL have
an accompanying DuckDB SQL constant, which the tests use as an independent reference implementation.
"""
