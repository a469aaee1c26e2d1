"""Predefined queries over a directory of the standard tables, each a function of (spark, data_dir).

Queries that write output use a new directory under `spark.checkpoint.dir`; call the underlying job to choose
the output path. Each `<QUERY>_SQL` constant is an independent reference implementation in DuckDB SQL, not
designed to scale. The tests compare each query's result against it.
"""
