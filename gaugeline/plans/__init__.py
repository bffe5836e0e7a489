"""Built-in jobs over a directory of input tables, each a function of ``(spark, data_dir)``.

Jobs that write output use a new directory under ``spark.checkpoint.dir``, then read the output
back and return it. Each job module has a matching ``*_sql`` module with the DuckDB reference
queries that the tests compare its results against.
"""
